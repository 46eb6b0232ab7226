SELECT store_id, day, count(*) AS bookings, count(*) FILTER (b.completed) AS completed,
    count(*) FILTER (cancelled) AS merchant_cancelled
FROM countable_bookings b GROUP BY 1, 2
