SELECT l.* REPLACE (
        coalesce(report_time(ledger_time(updated_on)), updated_on) AS updated_on,
        coalesce(report_time(ledger_time(created_on)), created_on) AS created_on,
        coalesce(report_time(ledger_time(transfer_date)), transfer_date) AS transfer_date
    ),
    range_start, range_end, file_name, regexp_replace(file_name, '\.[^.]*$', '') AS merchant,
    e.* EXCLUDE (file_id, row_no), NULL::VARCHAR AS other_cells
FROM grab_ledger l JOIN listed_files USING (file_id) LEFT JOIN grab_ledger_extras e USING (file_id, row_no)
WHERE feed = 'grab' AND accepted
QUALIFY coalesce(cleaned(transaction_id), cleaned(long_order_id)) IS NULL OR row_number() OVER (
    PARTITION BY range_start, range_end, cleaned(transaction_id),
        if(cleaned(transaction_id) IS NULL, cleaned(long_order_id), NULL)
    ORDER BY file_name, file_id, row_no
) = 1
