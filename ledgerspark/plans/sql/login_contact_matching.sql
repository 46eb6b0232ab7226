SELECT login_row, login_key,
    CASE WHEN login_key = contact_key THEN 'exact' WHEN login_key <> contact_key THEN 'suffix' ELSE 'none' END AS rule,
    roster_row, contact_key, cleaned(outlet_name) AS outlet_name
FROM (SELECT login_row, contact_key_of(username) AS login_key FROM portal_logins WHERE sheet = 'gofood')
LEFT JOIN (SELECT * FROM roster_rows WHERE live AND platform = 'GoFood')
    ON ends_with(contact_key, login_key) OR ends_with(login_key, contact_key)
QUALIFY row_number() OVER (PARTITION BY login_row ORDER BY login_key <> contact_key, roster_row) = 1
