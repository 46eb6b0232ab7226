SELECT 'Final OP' AS flag, coalesce(strftime(iso_time(complete_time), '%Y-%m'), '') AS month,
    coalesce(store_id, '') AS store_id, coalesce(store_name, '') AS store_name,
    coalesce(transaction_type, '') AS transaction_type, coalesce(transaction_id, '') AS transaction_id,
    coalesce(complete_time, '') AS complete_time, status,
    food_original_price, item_discounts, flash_sale_discount, surcharge_fee, merchant_voucher_subsidy,
    platform_flash_sale_subsidy, food_voucher_subsidy, food_direct_discount, transaction_amount, checkout_murah_price,
    coalesce(notes, '') AS notes, food_original_price - item_discounts AS net_sales, commission, revenue,
    '' AS move_to_oe_op
FROM shopee_order_master
