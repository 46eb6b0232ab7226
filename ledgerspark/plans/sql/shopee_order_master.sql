SELECT range_start, range_end, file_id, row_no, merchant, store_id, store_name, transaction_type,
    order_id AS transaction_id, coalesce(report_time(completed_at), complete_time) AS complete_time,
    coalesce(folded(status), '') AS status,
    food_original_price, item_discounts, flash_sale_discount, surcharge_fee, merchant_voucher_subsidy,
    platform_flash_sale_subsidy, food_voucher_subsidy, food_direct_discount, transaction_amount, checkout_murah_price,
    notes, (transaction_amount * 0.25)::DECIMAL(15, 2) AS commission,
    (food_original_price - transaction_amount * 0.75)::DECIMAL(15, 2) AS ofd_fees,
    (transaction_amount * 0.75)::DECIMAL(15, 2) AS revenue, NULL::VARCHAR AS other_cells
FROM accepted_orders
