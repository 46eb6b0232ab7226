WITH events AS (
    SELECT *, day < '2026-02-01' AS earlier FROM countable_bookings WHERE day BETWEEN '2026-01-22' AND '2026-04-30'
)
SELECT store_id, count(*) FILTER (NOT earlier) AS bookings, count(*) FILTER (NOT earlier AND e.accepted) AS accepted,
    count(*) FILTER (NOT earlier AND e.cancelled) AS cancelled, count(*) FILTER (earlier) AS prior_bookings,
    count(*) FILTER (earlier AND e.accepted) AS prior_accepted,
    count(*) FILTER (earlier AND e.cancelled) AS prior_cancelled
FROM events e GROUP BY 1
