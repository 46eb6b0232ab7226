WITH terms AS (
    SELECT DISTINCT folded(piece) AS term, trimmed(regexp_replace(term, '^bd ', '')) AS bare_term
    FROM run_requests, unnest(string_split(manager_names, '|')) AS pieces(piece) WHERE NOT is_blank(piece)
), staff AS (
    SELECT login_row, folded(username) AS account, folded(manager) AS whole,
        trimmed(regexp_replace(whole, '^bd ', '')) AS bare
    FROM portal_logins WHERE sheet = 'staff'
), expanded AS (
    SELECT term, if(count(login_row) = 0, [term], list(account)) AS usernames,
        if(count(login_row) = 0, [term], list(whole) || list(bare)) AS managers
    FROM terms LEFT JOIN staff ON bare = bare_term OR account = term GROUP BY term
), hits AS (
    SELECT term, roster_row, 'username' AS field
    FROM expanded JOIN roster_rows ON list_contains(usernames, nullif(folded(username), ''))
    WHERE platform = 'ShopeeFood'
    UNION ALL
    SELECT term, roster_row, 'manager'
    FROM expanded JOIN roster_rows ON list_contains(managers, nullif(folded(manager), ''))
    WHERE platform = 'ShopeeFood'
)
SELECT term, roster_row, if(count(*) = 2, 'both', min(field)) AS matched_on FROM hits GROUP BY 1, 2
