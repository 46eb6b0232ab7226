WITH audited AS (
    SELECT roster_row, platform, if(cleaned(second_username) IS NULL, username, second_username) AS account,
        CASE
            WHEN coalesce(account, '') = '' THEN 'empty'
            WHEN is_blank(account) THEN 'whitespace'
            WHEN replace(folded(account), chr(160), '')
                IN ('-', '--', 'null', 'none', 'n/a', 'na', 'sandi', 'password', 'username', 'pengguna')
                THEN 'placeholder'
        END AS reason
    FROM roster_rows WHERE platform IN ('GrabFood', 'ShopeeFood')
)
SELECT roster_row, platform, account, reason IS NULL AS is_valid, reason FROM audited
