WITH candidates AS (
    SELECT roster_row, folded(outlet_name) AS outlet, folded(branch_name) AS branch,
        cleaned(rtrim(trimmed(merchant_name), '_')) AS merchant
    FROM roster_rows WHERE live AND platform = 'ShopeeFood'
), first_mentions AS (
    SELECT outlet, merchant, min(roster_row) AS roster_row FROM candidates GROUP BY ALL
), resolved AS (
    SELECT request_id, name,
        (SELECT first(merchant ORDER BY roster_row) FROM candidates
         WHERE outlet = name AND branch <> '' AND branch = folded(branch_name)) AS by_branch,
        (SELECT string_agg(merchant, '|' ORDER BY roster_row) FROM first_mentions WHERE outlet = name) AS by_outlet
    FROM request_names WHERE feed = 'shopee'
)
SELECT request_id, name, coalesce(by_branch, by_outlet, name) AS merchants,
    CASE WHEN by_branch IS NOT NULL THEN 'branch' WHEN by_outlet IS NOT NULL THEN 'outlet' ELSE 'fallback' END AS rule
FROM resolved
