WITH fees AS (
    SELECT store_id, abs(coalesce(order_commission, 0) + coalesce(marketing_success_fee, 0)) AS itemised,
        net_sales - total AS payout
    FROM ledger_lines WHERE store_id IS NOT NULL AND net_sales IS NOT NULL AND total IS NOT NULL
)
SELECT store_id, count(*) AS lines, sum(itemised)::DECIMAL(25, 2) AS itemised_fees,
    sum(payout)::DECIMAL(25, 2) AS payout_fees, sum(payout - itemised)::DECIMAL(25, 2) AS gap,
    count(*) FILTER (payout <> itemised) AS differing_lines
FROM fees GROUP BY 1
