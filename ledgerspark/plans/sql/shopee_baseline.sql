WITH numbered AS (
    SELECT merchant, food_original_price - item_discounts - flash_sale_discount AS sales,
        dense_rank() OVER (ORDER BY month_of(completed_at)) AS n,
        count(DISTINCT month_of(completed_at)) OVER () AS months
    FROM accepted_orders
    WHERE is_plain(order_id) AND NOT says_cancelled(status) AND completed_at::DATE BETWEEN '2026-02-01' AND '2026-04-30'
)
SELECT merchant, 'Shopee' AS platform,
    sum(if(n = 1, sales, 0))::BIGINT AS sales_1, count(*) FILTER (n = 1) AS orders_1,
    (sum(if(n = 2, sales, 0)) FILTER (months >= 2))::BIGINT AS sales_2,
    (sum(if(n = 2, 1, 0)) FILTER (months >= 2))::BIGINT AS orders_2,
    (sum(if(n = 3, sales, 0)) FILTER (months >= 3))::BIGINT AS sales_3,
    (sum(if(n = 3, 1, 0)) FILTER (months >= 3))::BIGINT AS orders_3,
    sum(sales) / max(months) AS avg_sales, round_even(count(*) / max(months), 0)::BIGINT AS avg_orders
FROM numbered GROUP BY merchant
