SELECT order_id, if(min(modified_at) < '2026-04-01', 1, 2) AS sync_no
FROM (SELECT file_id, long_order_id AS order_id FROM ledger_lines UNION ALL SELECT file_id, order_id FROM order_lines)
JOIN listed_files USING (file_id) WHERE NOT leftover AND order_id IS NOT NULL GROUP BY 1
