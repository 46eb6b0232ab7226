WITH counts AS (
    SELECT category, status, count(*) AS lines
    FROM grab_ledger WHERE category IS NOT NULL AND status IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT DISTINCT category, unnest((SELECT list(DISTINCT status) FROM counts)) AS status FROM counts
)
SELECT category, status, coalesce(lines, 0) AS lines FROM grid LEFT JOIN counts USING (category, status)
