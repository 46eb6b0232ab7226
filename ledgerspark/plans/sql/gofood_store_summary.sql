SELECT store_id, range_start, range_end, count(*)::INT AS days,
    trunc(sum(d.gross))::BIGINT AS gross, trunc(sum(d.net))::BIGINT AS net,
    trunc(sum(d.commission))::BIGINT AS commission, trunc(sum(d.gross - d.net))::BIGINT AS deduction,
    sum(d.orders)::BIGINT AS orders, sum(d.cancelled)::BIGINT AS cancelled,
    trunc(sum(d.gross))::BIGINT // count(*) AS avg_gross, trunc(sum(d.net))::BIGINT // count(*) AS avg_net,
    trunc(sum(d.commission))::BIGINT // count(*) AS avg_commission,
    trunc(sum(d.gross - d.net))::BIGINT // count(*) AS avg_deduction,
    round_even(sum(d.orders) / count(*), 0)::BIGINT AS avg_orders,
    (round_even(100 * sum(d.cancelled) / count(*), 0) / 100)::DECIMAL(15, 2) AS avg_cancelled
FROM store_days d GROUP BY 1, 2, 3
