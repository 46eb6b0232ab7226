SELECT account, month_of(updated_on) AS month,
    count(DISTINCT long_order_id) FILTER (category = 'payment') AS payment_orders,
    count(DISTINCT long_order_id) FILTER (category IN ('payment', 'adjustment')) AS combined_orders,
    coalesce(sum(net_sales), 0)::DECIMAL(25, 2) AS all_sales,
    coalesce(sum(net_sales) FILTER (category = 'payment'), 0)::DECIMAL(25, 2) AS payment_sales,
    coalesce(sum(net_sales) FILTER (category IN ('payment', 'adjustment')), 0)::DECIMAL(25, 2) AS combined_sales,
    coalesce(sum(net_sales) FILTER (category <> 'payment'), 0)::DECIMAL(25, 2) AS non_payment_sales
FROM ledger_lines WHERE account IS NOT NULL AND updated_on IS NOT NULL GROUP BY 1, 2
