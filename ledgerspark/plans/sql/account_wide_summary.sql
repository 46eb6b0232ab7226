SELECT account, list(strftime(month, '%Y-%m') ORDER BY month) AS months,
    list(sales ORDER BY month) AS sales, list(orders ORDER BY month) AS orders
FROM account_months GROUP BY account
