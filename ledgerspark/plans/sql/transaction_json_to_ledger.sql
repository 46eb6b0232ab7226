WITH fields AS (
    SELECT *, coalesce(json_text(record -> 'transaction_category'), 'Payment') AS kind,
        coalesce(json_text(record -> 'transaction_status'), 'Settled') AS state,
        list_transform(
            [json_text(record -> 'created_at'), json_text(record -> 'updated_at')],
            lambda utc: CASE WHEN regexp_full_match(utc, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN date_trunc('minute', try_strptime(utc, '%Y-%m-%dT%H:%M:%SZ') + INTERVAL 7 HOUR) END
        ) AS times
    FROM page_records
    WHERE endpoint = 'grab_transactions'
        AND lower(json_text(record -> 'transaction_type')) IN ('grabfood', 'grabfood for one')
)
SELECT page_id, position, account,
    coalesce(json_id(record -> 'long_order_id'), 'DUMMY-' || json_id(record -> 'transaction_id')) AS long_order_id,
    upper(kind[1]) || lower(kind[2:]) AS category, upper(state[1]) || lower(state[2:]) AS status,
    times[1] AS created_on, times[2] AS updated_on,
    coalesce(json_digits(record -> 'net_total'), '0')::DECIMAL(15, 2) AS net_sales
FROM fields WHERE state <> 'canceled'
