SELECT cleaned(o.store_id) AS store_id,
    (row_number() OVER (store ORDER BY completed_at DESC, file_id, row_no))::INT AS position,
    count(*) OVER store AS total, file_id, row_no, completed_at, order_id, transaction_amount
FROM order_lines o WHERE cleaned(o.store_id) IS NOT NULL AND completed_at IS NOT NULL
WINDOW store AS (PARTITION BY cleaned(o.store_id)) QUALIFY position <= 50
