SELECT request_id, roster_row, label, login
FROM request_names q JOIN roster_rows r ON name = folded(outlet_name)
WHERE live AND (feed = 'grab' AND platform = 'GrabFood' OR feed = 'gofood' AND platform = 'GoFood')
    AND (is_blank(q.branch_name) OR folded(q.branch_name) = folded(r.branch_name))
UNION
SELECT request_id, roster_row, label, login
FROM request_names JOIN roster_rows ON rtrim(name, '_') = rtrim(lower(cleaned(merchant_name)), '_')
WHERE live AND feed = 'shopee' AND platform = 'ShopeeFood'
