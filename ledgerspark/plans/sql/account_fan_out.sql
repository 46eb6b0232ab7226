SELECT file_id, row_no, label, login AS account, store_id, transaction_id, net_sales
FROM grab_ledger l JOIN (SELECT DISTINCT login, label FROM grab_outlets) ON login = cleaned(l.account)
