WITH batches AS (
    SELECT *, abs(list_sum([0, order_commission, marketing_success_fee])) AS fees,
        list_sum([0, amount, discount_merchant_funded, delivery_fee_discount_merchant_funded]) AS net
    FROM ledger_lines WHERE long_order_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY file_id, long_order_id)
)
SELECT long_order_id AS external_id, last(file_id) OVER history AS last_file_id, store_id,
    coalesce(group_code, 'UNKNOWN') AS group_code, created_on, last(b.status) OVER history AS status,
    last(total) OVER history AS total, net::DECIMAL(15, 2) AS net_sales, (net - fees)::DECIMAL(15, 2) AS revenue
FROM batches b LEFT JOIN dim_merchants USING (store_id)
WINDOW history AS (PARTITION BY long_order_id ORDER BY file_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER history = 1
