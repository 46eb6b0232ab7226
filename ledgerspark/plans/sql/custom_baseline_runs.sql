WITH chosen AS (
    SELECT DISTINCT request_id, start_date, end_date, login AS account
    FROM request_names q JOIN roster_rows r ON folded(r.outlet_name) = q.name
    WHERE feed = 'grab' AND valid AND live AND platform = 'GrabFood'
        AND (is_blank(q.branch_name) OR folded(q.branch_name) = folded(r.branch_name))
), monthly AS (
    SELECT request_id, account, month_of(updated_on) AS month, count(*) AS orders,
        coalesce(sum(net_sales), 0)::DECIMAL(25, 2) AS sales
    FROM chosen JOIN ledger_lines USING (account)
    WHERE is_punctuated(long_order_id) AND open AND updated_on::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT request_id, account, month, (dense_rank() OVER (PARTITION BY request_id ORDER BY month))::INT AS month_no,
    orders, sales
FROM monthly
