WITH days AS (
    SELECT request_id, requested_at::DATE AS as_of, date_trunc('week', as_of)::DATE AS monday,
        month_of(as_of) AS first_0, month_of(first_0 - 1) AS first_1, month_of(first_1 - 1) AS first_2,
        month_of(first_2 - 1) AS first_3
    FROM run_requests
)
SELECT request_id,
    unnest(['week', 'brand_week', 'last_7', 'last_90', 'last_120', 'month_1', 'month_2', 'month_3', 'three_months'])
        AS period,
    as_of,
    unnest([monday - 7, monday - 7, as_of - 6, as_of - 90, as_of - 120, first_1, first_2, first_3, first_3])
        AS start_date,
    unnest([monday - 1, monday, as_of, as_of, as_of, first_0 - 1, first_1 - 1, first_2 - 1, first_0 - 1]) AS end_date
FROM days
