SELECT request_id, export_id, export_name, url, jakarta_time(create_time * 1000) AS created_at
FROM run_requests JOIN export_listing USING (account)
WHERE feed = 'shopee' AND endpoint = 'order_exports' AND NOT is_blank(account) AND status IN (2, 3)
    AND NOT is_blank(url) AND export_id IS NOT NULL AND created_at >= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id, export_id ORDER BY page_id DESC, position DESC) = 1
