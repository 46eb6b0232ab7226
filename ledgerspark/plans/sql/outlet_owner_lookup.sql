SELECT name, CASE WHEN outlet = name THEN 'exact' WHEN outlet <> name THEN 'contains' ELSE 'none' END AS rule,
    roster_row, coalesce(cleaned(owner_name), '-') AS owner
FROM (SELECT DISTINCT name FROM request_names)
LEFT JOIN (SELECT *, folded(outlet_name) AS outlet FROM outlet_roster) ON contains(outlet, name)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY outlet <> name, roster_row) = 1
