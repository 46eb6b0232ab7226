WITH staged AS (
    SELECT *, abs(list_sum([0, marketing_success_fee, order_commission]))::DECIMAL(15, 2) AS fees,
        list_sum([0, amount, discount_merchant_funded, delivery_fee_discount_merchant_funded])::DECIMAL(15, 2) AS net
    FROM grab_staging_upsert
)
SELECT long_order_id AS external_id, created_on, coalesce(s.merchant_id, d.merchant_id, 'UNKNOWN') AS merchant_id,
    coalesce(group_code, 'UNKNOWN') AS group_code, coalesce(outlet_name, s.merchant_name) AS outlet_name,
    coalesce(branch_name, 'UNKNOWN') AS branch_name, store_name, s.status, amount AS gross_amount,
    discount_merchant_funded AS discounts, delivery_fee_discount_merchant_funded AS delivery_discount,
    net AS net_sales, marketing_success_fee AS marketing_fee, order_commission AS commission, fees AS ofd_fees,
    (net - fees)::DECIMAL(15, 2) AS revenue
FROM staged s LEFT JOIN dim_merchants d USING (store_id)
