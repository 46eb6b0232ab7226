WITH asked AS (
    SELECT * FROM typed_requests WHERE feed = 'shopee_vb' AND valid
), candidates AS (
    SELECT request_id, page_id, position, json_id(record -> 'task_id') AS id, json_text(record -> 'file_url') AS link,
        NOT is_blank(link) AND coalesce(
            jakarta_time(json_digits(record -> 'last_modified')::BIGINT * 1000) >= end_date + TIME '23:59:59', false
        ) AS fresh
    FROM asked JOIN page_records USING (account)
    WHERE endpoint = 'wallet_exports' AND NOT is_blank(account) AND json_digits(record -> 'task_status') = '3'
        AND contains(json_text(record -> 'task_name'), stamp)
)
SELECT request_id, if(bool_or(fresh), 'reuse', 'export') AS action,
    first(id ORDER BY page_id, position) FILTER (fresh) AS task_id,
    first(link ORDER BY page_id, position) FILTER (fresh) AS url, count(*) FILTER (NOT fresh) AS stale_records
FROM asked LEFT JOIN candidates USING (request_id) GROUP BY 1
