WITH named AS (
    SELECT *,
        regexp_replace(
            concat('BASELINE_CUSTOM_', trimmed(outlet_names), '_', trimmed(branch_name)), '[ /\\|]', '_', 'g'
        ) AS custom
    FROM typed_requests
)
SELECT request_id, start_date, end_date,
    CASE WHEN valid THEN 'valid' WHEN start_date > end_date THEN 'reversed' ELSE 'unreadable' END AS verdict,
    if(valid, epoch_ms(start_date - INTERVAL 7 HOUR), NULL) AS from_ms,
    if(valid, epoch_ms(end_date + TIME '23:59:59.999' - INTERVAL 7 HOUR), NULL) AS to_ms,
    if(valid, start_date || '_to_' || end_date, NULL) AS folder,
    CASE
        WHEN NOT valid THEN NULL
        WHEN is_blank(outlet_names) AND is_blank(branch_name) THEN 'BASELINE_MASTER'
        WHEN length(custom) > 50 THEN 'BASELINE_CUSTOM_MULTIPLE_OUTLETS'
        ELSE custom
    END AS report_name
FROM named
