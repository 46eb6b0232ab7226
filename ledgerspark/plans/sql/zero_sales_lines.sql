SELECT file_id, row_no, account, long_order_id, category, status, net_sales,
    CASE
        WHEN plain_number(net_sales) = 0 THEN 'zero' WHEN cleaned(net_sales) IS NULL THEN 'missing' ELSE 'unreadable'
    END AS problem
FROM grab_ledger WHERE status IN ('Completed', 'Transferred') AND coalesce(plain_number(net_sales), 0) = 0
