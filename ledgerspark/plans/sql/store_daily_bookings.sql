WITH calendar AS (
    SELECT DISTINCT store_id, unnest(generate_series(DATE '2026-01-19', DATE '2026-05-10', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT store_id FROM countable_bookings WHERE day BETWEEN '2026-01-19' AND '2026-05-10')
)
SELECT store_id, day, count(b.store_id) AS bookings, count(*) FILTER (b.completed) AS completed,
    count(*) FILTER (cancelled) AS merchant_cancelled
FROM calendar LEFT JOIN countable_bookings b USING (store_id, day) GROUP BY 1, 2
