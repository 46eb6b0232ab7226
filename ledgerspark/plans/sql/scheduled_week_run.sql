WITH delivered AS (
    SELECT 'GrabFood' AS platform, merchant AS source, range_start, range_end,
        plain_number(net_sales) AS sales, plain_number(total) AS payout, false AS fed
    FROM grab_ledger_master
    UNION ALL
    SELECT 'ShopeeFood', merchant, range_start, range_end, transaction_amount, revenue, false FROM shopee_order_master
    UNION ALL
    SELECT 'GoFood', store_id, range_start, range_end, m.gross, net, f.day IS NOT NULL
    FROM gofood_daily_master m LEFT JOIN gofood_daily_feed f USING (store_id, range_start, range_end, day)
)
SELECT platform, source, range_start, range_end, count(*) AS master_rows,
    coalesce(sum(sales), 0)::DECIMAL(25, 2) AS sales, coalesce(sum(payout), 0)::DECIMAL(25, 2) AS payout,
    count(*) FILTER (fed) AS fed_rows
FROM delivered WHERE range_start = '2026-05-04' AND range_end = '2026-05-10' GROUP BY ALL
