WITH latest AS (
    SELECT contact_key_of(account) AS page_key, first(page_id ORDER BY fetched_at DESC, page_id DESC) AS page_id
    FROM good_pages WHERE endpoint = 'gofood_stores' GROUP BY 1
), hits AS (
    SELECT page_key, position, record, json_id(record -> 'id') AS id FROM latest JOIN page_records USING (page_id)
)
SELECT roster_row, coalesce(position, 0) AS hit_no, if(position IS NULL, cleaned(r.store_id), id) AS store_id,
    coalesce(json_text(record -> 'outlet_name'), cleaned(branch_name)) AS branch,
    CASE
        WHEN position IS NULL THEN cleaned(outlet_name)
        WHEN folded(branch) NOT IN ('', 'tanpa cabang') THEN branch
        ELSE coalesce(json_text(record -> 'merchant_name'), cleaned(outlet_name))
    END AS label,
    list_filter([cleaned(email), nullif(cleaned(second_email), cleaned(email))], lambda address: address IS NOT NULL)
        AS emails
FROM roster_rows r
LEFT JOIN hits ON page_key = contact_key AND (cleaned(r.store_id) IS NULL OR cleaned(r.store_id) = id)
WHERE live AND platform = 'GoFood' AND contact_key IS NOT NULL
