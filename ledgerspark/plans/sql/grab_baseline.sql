WITH counted AS (
    SELECT account AS merchant, baseline_time::DATE AS day, coalesce(net_sales, 0) AS sales, 1 AS orders
    FROM ledger_lines WHERE is_punctuated(long_order_id) AND open
    UNION ALL
    SELECT cleaned(account), day, net_sales, transactions FROM insights_ingest
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY month_of(day)) AS n, count(DISTINCT month_of(day)) OVER () AS months
    FROM counted WHERE merchant IS NOT NULL AND day BETWEEN '2026-02-01' AND '2026-04-30'
)
SELECT merchant, 'Grab' AS platform,
    sum(if(n = 1, sales, 0))::DECIMAL(25, 2) AS sales_1, sum(if(n = 1, orders, 0))::BIGINT AS orders_1,
    (sum(if(n = 2, sales, 0)) FILTER (months >= 2))::DECIMAL(25, 2) AS sales_2,
    (sum(if(n = 2, orders, 0)) FILTER (months >= 2))::BIGINT AS orders_2,
    (sum(if(n = 3, sales, 0)) FILTER (months >= 3))::DECIMAL(25, 2) AS sales_3,
    (sum(if(n = 3, orders, 0)) FILTER (months >= 3))::BIGINT AS orders_3,
    sum(sales) / max(months) AS avg_sales, round_even(sum(orders) / max(months), 0)::BIGINT AS avg_orders
FROM numbered GROUP BY merchant
