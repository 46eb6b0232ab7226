WITH pointers AS (
    SELECT DISTINCT folded(outlet_name) AS outlet, platform,
        CASE platform
            WHEN 'GrabFood' THEN login WHEN 'ShopeeFood' THEN cleaned(merchant_name) ELSE cleaned(store_id)
        END AS source
    FROM roster_rows WHERE live AND cleaned(outlet_name) IS NOT NULL
), stacked AS (
    SELECT 'GrabFood' AS platform, merchant AS source, * EXCLUDE (merchant, platform) FROM grab_baseline
    UNION ALL
    SELECT 'ShopeeFood', * EXCLUDE (platform) FROM shopee_baseline
    UNION ALL
    SELECT 'GoFood', * EXCLUDE (merchant, platform) FROM gofood_baseline
)
SELECT outlet, stacked.* REPLACE (
    sales_1::DECIMAL(25, 2) AS sales_1, sales_2::DECIMAL(25, 2) AS sales_2, sales_3::DECIMAL(25, 2) AS sales_3
)
FROM pointers JOIN stacked USING (platform, source)
