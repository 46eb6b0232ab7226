SELECT account, month_of(updated_on) AS month, count(*) AS orders,
    coalesce(sum(l.net_sales), 0)::DECIMAL(25, 2) AS net_sales,
    'Rp' || dot_grouped(round_even(coalesce(sum(l.net_sales), 0), 0)) AS sales_text
FROM ledger_lines l
WHERE account IS NOT NULL AND is_plain(long_order_id) AND category IN ('payment', 'adjustment') AND open
    AND updated_on IS NOT NULL
GROUP BY 1, 2
