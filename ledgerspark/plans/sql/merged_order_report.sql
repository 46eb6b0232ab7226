SELECT row_number() OVER (ORDER BY merchant, completed_at NULLS LAST, file_id, row_no) AS position,
    merchant, completed_at, file_id, row_no, order_id, transaction_amount
FROM accepted_orders
