WITH days AS (
    SELECT store_id, month(day) - 1 AS n, gross, orders FROM store_days WHERE day BETWEEN '2026-02-01' AND '2026-04-30'
    UNION ALL
    SELECT store_id, 1, 0, 0 FROM gofood_responses
)
SELECT store_id, outlet_name AS merchant, 'GoFood' AS platform,
    trunc(sum(if(n = 1, gross, 0)))::BIGINT AS sales_1, sum(if(n = 1, orders, 0))::BIGINT AS orders_1,
    trunc(sum(if(n = 2, gross, 0)))::BIGINT AS sales_2, sum(if(n = 2, orders, 0))::BIGINT AS orders_2,
    trunc(sum(if(n = 3, gross, 0)))::BIGINT AS sales_3, sum(if(n = 3, orders, 0))::BIGINT AS orders_3,
    trunc(sum(gross) / 3)::BIGINT AS avg_sales, round(sum(orders) / 3)::BIGINT AS avg_orders
FROM days LEFT JOIN gofood_outlets USING (store_id) GROUP BY 1, 2
