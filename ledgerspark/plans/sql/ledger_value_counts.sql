WITH counts AS (
    SELECT 'category' AS column_name, category AS value, count(*) AS lines FROM grab_ledger GROUP BY category
    UNION ALL
    SELECT 'status', status, count(*) FROM grab_ledger GROUP BY status
)
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY lines DESC, value))::INT AS position
FROM counts WHERE value IS NOT NULL
