SELECT response_id, position, store_id, metric, key_ms, day, strftime(day, '%Y-%m') AS month, value
FROM answer_buckets JOIN gofood_responses USING (response_id)
