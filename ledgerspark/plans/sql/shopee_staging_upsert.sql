WITH batches AS (
    SELECT * FROM accepted_orders WHERE order_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY file_id, order_id)
)
SELECT order_id AS transaction_id, file_id AS first_file_id, last(file_id) OVER history AS last_file_id,
    cleaned(store_id) AS store_id, cleaned(store_name) AS store_name, cleaned(transaction_type) AS transaction_type,
    completed_at AS complete_time, last(cleaned(status)) OVER history AS status,
    COLUMNS('.*_(?:price|discounts?|fee|subsidy|amount)$')::DECIMAL(15, 2),
    (b.food_original_price - b.item_discounts)::DECIMAL(15, 2) AS net_sales,
    (b.transaction_amount * 0.25)::DECIMAL(15, 2) AS commission,
    (last(b.transaction_amount) OVER history * 0.75)::DECIMAL(15, 2) AS revenue
FROM batches b
WINDOW history AS (
    PARTITION BY order_id ORDER BY modified_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER history = 1
