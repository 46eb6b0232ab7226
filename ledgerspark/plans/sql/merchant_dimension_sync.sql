WITH listed AS (
    SELECT cleaned(r.store_id) AS store_id, app_label AS platform, outlet_name, branch_name, group_code, owner_name,
        merchant_id, merchant_name, login AS username, status, live AS is_active, TIMESTAMP '2026-05-13' AS updated_at
    FROM roster_rows r WHERE cleaned(r.store_id) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cleaned(r.store_id) ORDER BY roster_row) = 1
)
SELECT * FROM listed WHERE is_active
UNION ALL
SELECT * FROM dim_merchants WHERE store_id NOT IN (SELECT store_id FROM listed) AND coalesce(is_active, true)
