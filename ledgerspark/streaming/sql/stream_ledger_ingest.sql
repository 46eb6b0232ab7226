SELECT file_id, row_no, l.account, l.store_id, l.transaction_id, l.long_order_id, l.category,
    coalesce(folded(stored.status), '') AS status, l.created_on, l.updated_on, l.net_sales, l.total
FROM ledger_lines l JOIN grab_ledger stored USING (file_id, row_no)
