WITH lists AS (
    SELECT DISTINCT unnest([r.platform, 'ALL']) AS platform, cleaned(outlet_name) AS outlet
    FROM roster_rows r
    WHERE live AND outlet IS NOT NULL AND (
        r.platform = 'GrabFood' AND login IS NOT NULL
        OR r.platform = 'ShopeeFood' AND cleaned(merchant_name) IS NOT NULL
        OR r.platform = 'GoFood' AND (cleaned(email) IS NOT NULL OR cleaned(phone) IS NOT NULL)
    )
)
SELECT *, row_number() OVER (PARTITION BY platform ORDER BY lower(outlet), outlet) AS position FROM lists
