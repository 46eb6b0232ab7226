SELECT transaction_id AS external_id, complete_time AS created_on, coalesce(merchant_id, 'UNKNOWN') AS merchant_id,
    coalesce(group_code, 'UNKNOWN') AS group_code, coalesce(outlet_name, store_name) AS outlet_name,
    coalesce(branch_name, 'UNKNOWN') AS branch_name, store_name, s.status, food_original_price AS gross_amount,
    (item_discounts + flash_sale_discount + merchant_voucher_subsidy + food_voucher_subsidy)::DECIMAL(15, 2)
        AS discounts,
    net_sales, commission, commission AS ofd_fees, (transaction_amount - commission)::DECIMAL(15, 2) AS revenue
FROM shopee_staging_upsert s LEFT JOIN dim_merchants USING (store_id)
