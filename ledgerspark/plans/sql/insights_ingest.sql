SELECT file_id, row_no, account, merchant, grab_service,
    if(regexp_full_match(trimmed(report_date), '.*/\d{4}'), typed_date(report_date), NULL) AS day,
    monthname(day) AS month_name, coalesce(grouped_number(net_sales_rp), 0) AS net_sales,
    coalesce(grouped_number(number_of_transactions), 0) AS transactions
FROM grab_insights WHERE grab_service ILIKE '%grabfood%'
