WITH repeated AS (
    SELECT file_id, row_no, cleaned(long_order_id) AS id, category, status, net_sales,
        row_number() OVER (PARTITION BY cleaned(long_order_id) ORDER BY file_id, row_no) AS occurrence_no,
        count(*) OVER (PARTITION BY cleaned(long_order_id)) AS occurrences
    FROM grab_ledger WHERE cleaned(long_order_id) IS NOT NULL QUALIFY occurrences > 1
)
SELECT file_id, row_no, id AS long_order_id, occurrence_no, occurrences,
    (SELECT count(DISTINCT id) FROM repeated) AS duplicated_ids, category, status, net_sales
FROM repeated
