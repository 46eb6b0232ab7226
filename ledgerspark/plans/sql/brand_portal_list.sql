WITH portals AS (
    SELECT cleaned(portal) AS portal, bool_or(sheet = 'grab_vb') AS on_grab, bool_or(sheet = 'shopee_vb') AS on_shopee
    FROM open_logins WHERE sheet = 'grab_vb' OR sheet = 'shopee_vb' AND folded(portal_role) = 'owner' GROUP BY 1
)
SELECT portal, row_number() OVER (ORDER BY lower(portal), portal) AS position, on_grab, on_shopee
FROM portals WHERE portal IS NOT NULL
