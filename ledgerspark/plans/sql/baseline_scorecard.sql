WITH sources AS (
    SELECT outlet, platform, len(list_filter([sales_1, sales_2, sales_3], lambda amount: amount IS NOT NULL)) AS n,
        list_sum([sales_1, sales_2, sales_3]) AS sales, list_sum([orders_1, orders_2, orders_3]) AS orders
    FROM combined_baseline
), owners AS (
    SELECT folded(outlet_name) AS outlet, first(cleaned(owner_name) ORDER BY roster_row) AS name
    FROM outlet_roster GROUP BY 1
)
SELECT outlet, coalesce(name, '-') AS owner, '13 Mei 2026' AS report_date, max(n)::INT AS months,
    'Rp ' || dot_grouped(trunc(sum(if(platform = 'GrabFood', sales, 0)) / max(n))) AS grab_sales,
    round_even(sum(if(platform = 'GrabFood', orders, 0)) / max(n), 0)::BIGINT AS grab_orders,
    'Rp ' || dot_grouped(trunc(sum(if(platform = 'ShopeeFood', sales, 0)) / max(n))) AS shopee_sales,
    round_even(sum(if(platform = 'ShopeeFood', orders, 0)) / max(n), 0)::BIGINT AS shopee_orders,
    'Rp ' || dot_grouped(trunc(sum(if(platform = 'GoFood', sales, 0)) / max(n))) AS gofood_sales,
    round_even(sum(if(platform = 'GoFood', orders, 0)) / max(n), 0)::BIGINT AS gofood_orders,
    'Rp ' || dot_grouped(trunc(sum(sales) / max(n))) AS total_sales,
    round_even(sum(orders) / max(n), 0)::BIGINT AS total_orders
FROM sources JOIN owners USING (outlet) GROUP BY 1, 2
