WITH sheet AS (
    SELECT roster_row, login, if(roster_row = min(roster_row) OVER (PARTITION BY login), login, NULL) AS takes
    FROM roster_rows WHERE platform = 'GrabFood'
), updates AS (
    SELECT account,
        coalesce(sales[1], 0) AS sales_1, coalesce(sales[2], 0) AS sales_2, coalesce(sales[3], 0) AS sales_3,
        coalesce(orders[1], 0) AS orders_1, coalesce(orders[2], 0) AS orders_2, coalesce(orders[3], 0) AS orders_3
    FROM account_wide_summary
)
SELECT roster_row, coalesce(login, account) AS username,
    CASE WHEN roster_row IS NULL THEN 'unknown' WHEN account IS NULL THEN 'untouched' ELSE 'updated' END AS outcome,
    updates.* EXCLUDE (account)
FROM sheet FULL JOIN updates ON takes = account
