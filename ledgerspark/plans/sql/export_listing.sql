SELECT page_id, position, endpoint, account, json_id(record -> 'reportId') AS export_id,
    json_text(record -> 'reportName') AS export_name, json_digits(record -> 'reportStatus')::INT AS status,
    json_text(record -> 'downLoadUrl') AS url, json_digits(record -> 'createTime')::BIGINT AS create_time,
    coalesce(nullif(json_digits(asked -> 'startTime'), '0'), json_digits(record -> 'startTime'))::BIGINT AS start_time,
    coalesce(nullif(json_digits(asked -> 'endTime'), '0'), json_digits(record -> 'endTime'))::BIGINT AS end_time
FROM (SELECT *, json_or_null(json_text(record -> 'filterData')) AS asked FROM page_records)
WHERE endpoint = 'order_exports'
UNION ALL
SELECT page_id, position, endpoint, account, json_id(record -> 'task_id'), json_text(record -> 'task_name'),
    json_digits(record -> 'task_status')::INT, json_text(record -> 'file_url'), 0, NULL, NULL
FROM page_records WHERE endpoint = 'wallet_exports'
