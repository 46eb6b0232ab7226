WITH staff AS (
    SELECT login_row, folded(username) AS account, folded(manager) AS boss, cleaned(phone) AS number
    FROM portal_logins WHERE sheet = 'staff'
), merchants AS (
    SELECT cleaned(rtrim(folded(merchant_name), '_')) AS merchant, roster_row, cleaned(username) AS own_account,
        nullif(folded(manager), '') AS own_boss
    FROM roster_rows WHERE platform = 'ShopeeFood' AND merchant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY roster_row) = 1
)
SELECT merchant, roster_row, coalesce(own_account, 'default') AS username,
    coalesce(
        (SELECT regexp_replace(first(number ORDER BY login_row), '^\+', '')
         FROM staff WHERE account = lower(own_account)),
        'default'
    ) AS phone,
    coalesce(
        (SELECT last(number ORDER BY login_row) FROM staff WHERE number IS NOT NULL AND boss = own_boss),
        (SELECT last(number ORDER BY login_row) FROM staff WHERE number IS NOT NULL AND boss = 'all')
    ) AS manager_phone
FROM merchants
