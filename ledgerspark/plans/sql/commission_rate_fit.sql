WITH points AS (
    SELECT store_id, net_sales::DOUBLE AS x, -order_commission::DOUBLE AS y
    FROM ledger_lines
    WHERE store_id IS NOT NULL AND category = 'payment' AND open AND net_sales > 0 AND order_commission IS NOT NULL
)
SELECT store_id, count(*) AS lines, sum(x * y) / sum(x * x) AS rate,
    rate * sum(x * y) / nullif(sum(y * y), 0) AS explained
FROM points GROUP BY 1
