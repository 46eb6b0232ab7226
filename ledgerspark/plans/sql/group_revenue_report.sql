WITH facts AS (
    SELECT 'GrabFood' AS platform, * FROM grab_fact_refresh
    UNION ALL BY NAME
    SELECT 'ShopeeFood' AS platform, * FROM shopee_fact_refresh
), levelled AS (
    SELECT level, coalesce(strftime(created_on, '%Y-%m'), '') AS month, if(depth > 1, platform, '') AS platform,
        if(depth > 2, group_code, '') AS group_code, if(depth > 3, coalesce(outlet_name, ''), '') AS outlet_name,
        NOT says_cancelled(status) AS counts, net_sales, ofd_fees, revenue
    FROM facts, (VALUES ('month', 1), ('platform', 2), ('group', 3), ('outlet', 4)) AS levels(level, depth)
), totals AS (
    SELECT level, month, platform, group_code, outlet_name,
        count(*) FILTER (counts) AS orders, count(*) FILTER (NOT counts) AS cancelled,
        sum(if(counts, net_sales, 0))::DECIMAL(25, 2) AS net_sales,
        sum(if(counts, ofd_fees, 0))::DECIMAL(25, 2) AS ofd_fees,
        sum(if(counts, revenue, 0))::DECIMAL(25, 2) AS revenue
    FROM levelled GROUP BY ALL
), shared AS (
    SELECT *, list_transform([ofd_fees, revenue], lambda part: if(
        net_sales = 0,
        '0%',
        (sign(part) * sign(net_sales) * 0.01 * (
            ((abs(part) * 100)::HUGEINT * 20000 // nullif((abs(net_sales) * 100)::HUGEINT, 0) + 1) // 2
        )::BIGINT) || '%'
    )) AS shares
    FROM totals
)
SELECT * EXCLUDE (shares), shares[1] AS gmv_vs_ofd_fees, shares[2] AS gmv_vs_revenue FROM shared
