WITH counts AS (
    SELECT file_id, count(*) AS n FROM (
        SELECT file_id FROM grab_ledger
        UNION ALL SELECT file_id FROM grab_insights
        UNION ALL SELECT file_id FROM shopee_orders
    ) GROUP BY 1
)
SELECT file_id, merchant, coalesce(n, 0) AS lines, missing_headers,
    CASE
        WHEN leftover THEN 'leftover'
        WHEN feed = 'shopee' AND merchant IS NULL THEN 'no_merchant'
        WHEN header_cells IS NULL THEN 'unreadable'
        WHEN n IS NULL THEN 'empty'
        WHEN len(missing_headers) > 0 THEN 'missing_columns'
        ELSE 'included'
    END AS verdict
FROM listed_files LEFT JOIN counts USING (file_id)
