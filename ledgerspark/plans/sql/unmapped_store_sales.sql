WITH traded AS (
    SELECT 'GrabFood' AS platform, store_id, net_sales FROM ledger_lines
    UNION ALL
    SELECT 'ShopeeFood', cleaned(store_id), food_original_price - item_discounts FROM order_lines
), states AS (
    SELECT trimmed(store_id) AS store_id, if(first(live ORDER BY roster_row), 'live', 'not_live') AS state
    FROM roster_rows GROUP BY 1
)
SELECT platform, store_id, count(*) AS lines, coalesce(sum(net_sales), 0)::DECIMAL(25, 2) AS net_sales,
    coalesce(min(state), 'absent') AS roster_state
FROM traded LEFT JOIN states USING (store_id)
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_merchants) GROUP BY 1, 2
