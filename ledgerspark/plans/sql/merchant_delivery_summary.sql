WITH merchants AS (
    SELECT DISTINCT cleaned(merchant_name) AS merchant FROM roster_rows WHERE live AND platform = 'ShopeeFood'
), counted AS (
    SELECT merchant,
        (SELECT count(DISTINCT (range_start, range_end)) FROM export_files WHERE feed = 'shopee') AS expected,
        count(DISTINCT (range_start, range_end)) FILTER (file_id IS NOT NULL) AS received,
        count(DISTINCT file_id) AS files, count(row_no) AS lines
    FROM merchants
    LEFT JOIN (SELECT * FROM listed_files WHERE NOT leftover) USING (merchant)
    LEFT JOIN shopee_orders USING (file_id)
    WHERE merchant IS NOT NULL GROUP BY 1
)
SELECT *, received < expected AS failed FROM counted
