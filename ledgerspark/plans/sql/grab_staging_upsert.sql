WITH batches AS (
    SELECT l.*, modified_at
    FROM ledger_lines l JOIN listed_files USING (file_id)
    WHERE accepted AND feed IN ('grab', 'grab_vb') AND long_order_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY file_id, long_order_id)
)
SELECT long_order_id, file_id AS first_file_id, last(file_id) OVER history AS last_file_id,
    merchant_name, merchant_id, store_name, store_id, created_on, last(status) OVER history AS status, transaction_id,
    amount, discount_merchant_funded, delivery_fee_discount_merchant_funded, net_sales, marketing_success_fee,
    order_commission, last(total) OVER history AS total
FROM batches
WINDOW history AS (
    PARTITION BY long_order_id ORDER BY modified_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER history = 1
