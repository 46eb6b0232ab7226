WITH portals AS (
    SELECT DISTINCT cleaned(portal) AS portal FROM open_logins WHERE sheet = 'grab_vb' AND cleaned(username) IS NOT NULL
), latest AS (
    SELECT portal, file_id, range_start, range_end, stem
    FROM portals JOIN listed_files ON base = regexp_replace(portal, '[/\\]', '_', 'g') || '_'
    WHERE feed = 'grab_vb' AND header_cells IS NOT NULL AND NOT leftover
    QUALIFY row_number() OVER (PARTITION BY portal, range_start, range_end ORDER BY modified_at DESC, file_id DESC) = 1
)
SELECT portal, file_id, row_no, range_start, range_end, stem AS file_stem, store_id, transaction_id,
    cleaned(l.long_order_id) AS long_order_id, category, status, created_on, net_sales, total
FROM latest JOIN grab_ledger l USING (file_id) WHERE is_punctuated(cleaned(l.long_order_id))
