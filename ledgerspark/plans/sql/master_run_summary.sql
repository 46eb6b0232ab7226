WITH lines AS (
    SELECT 'GrabFood' AS platform, f.range_start, f.range_end, file_id, l.merchant_name AS merchant,
        m.file_name IS NOT NULL AS kept
    FROM ledger_lines l JOIN listed_files f USING (file_id) LEFT JOIN grab_ledger_master m USING (file_id, row_no)
    WHERE feed = 'grab' AND accepted
    UNION ALL
    SELECT 'ShopeeFood', range_start, range_end, file_id, merchant, true FROM accepted_orders
)
SELECT platform, range_start, range_end, count(DISTINCT file_id) AS files, count(DISTINCT merchant) AS merchants,
    count(*) AS lines_read, count(*) FILTER (kept) AS master_rows, count(*) FILTER (NOT kept) AS repeats_removed
FROM lines GROUP BY ALL
