WITH days AS (
    SELECT store_id, month_of(day) AS month, gross, net, commission, ads, orders, cancelled
    FROM store_days WHERE day BETWEEN '2026-02-01' AND '2026-04-30'
    UNION ALL
    SELECT store_id, unnest(['2026-02-01', '2026-03-01', '2026-04-01']::DATE[]), 0, 0, 0, 0, 0, 0 FROM gofood_responses
)
SELECT store_id, month, trunc(sum(d.gross))::BIGINT AS gross, trunc(sum(d.net))::BIGINT AS net,
    trunc(sum(commission))::BIGINT AS commission, trunc(sum(ads))::BIGINT AS ads,
    trunc(sum(d.gross - d.net))::BIGINT AS deduction, sum(d.orders)::BIGINT AS orders,
    sum(cancelled)::BIGINT AS cancelled,
    if(sum(d.orders) = 0, 0, trunc(sum(d.gross) / sum(d.orders)))::BIGINT AS order_value
FROM days d GROUP BY 1, 2
