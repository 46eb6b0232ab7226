WITH lines AS (
    SELECT *, updated_on IS NOT NULL AS dated, category IN ('payment', 'adjustment') AS paid,
        is_plain(long_order_id) AS plain, is_punctuated(long_order_id) AS punctuated
    FROM ledger_lines WHERE account IS NOT NULL
), marked AS (
    SELECT account, net_sales, unnest([
        {'profile': 'grab_unfiltered', 'passes': dated},
        {'profile': 'grab_***', 'passes': dated AND open AND plain},
        {'profile': 'grab_strict', 'passes': dated AND open AND paid AND plain},
        {'profile': 'grab_created', 'passes': open AND paid AND plain AND (dated OR created_on IS NOT NULL)},
        {'profile': 'grab_baseline', 'passes': open AND punctuated AND baseline_time IS NOT NULL},
        {'profile': 'grab_vb_master', 'passes': punctuated}
    ], recursive := true)
    FROM lines
)
SELECT account, profile, count(*) FILTER (passes) AS orders,
    coalesce(sum(net_sales) FILTER (passes), 0)::DECIMAL(25, 2) AS net_sales
FROM marked GROUP BY 1, 2
