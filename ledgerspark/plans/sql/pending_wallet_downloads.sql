WITH history AS (
    SELECT * REPLACE (cleaned(account) AS account),
        EXISTS (SELECT 1 FROM inbox_files WHERE kind = 'wallet_xlsx' AND file_name = saved_file) AS done
    FROM typed_requests WHERE feed = 'shopee_vb' AND valid
)
SELECT account, start_date AS range_start, end_date AS range_end, account || '::' || stamp AS history_key,
    count(*) AS requests, if(bool_and(is_blank(saved_file)), 'never_saved', 'file_gone') AS reason
FROM history WHERE account IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING NOT bool_or(done)
