SELECT file_id, feed, range_start, range_end, file_name,
    row_number() OVER (PARTITION BY feed, range_start, range_end ORDER BY file_name, file_id) AS position, base,
    count(*) OVER copies_of AS copies,
    row_number() OVER (copies_of ORDER BY modified_at DESC, file_id DESC) = 1 AS is_latest
FROM listed_files WHERE NOT leftover WINDOW copies_of AS (PARTITION BY feed, range_start, range_end, base)
