WITH dimensions AS (
    SELECT true AS first_run, * FROM dim_merchants UNION ALL SELECT false, * FROM merchant_dimension_sync
), facts AS (
    SELECT 'GrabFood' AS platform, f.*, first_file_id, store_id, s.merchant_id AS own_id, merchant_name AS own_name
    FROM grab_fact_refresh f JOIN grab_staging_upsert s ON external_id = long_order_id
    UNION ALL BY NAME
    SELECT 'ShopeeFood' AS platform, f.*, first_file_id, store_id, s.store_name AS own_name
    FROM shopee_fact_refresh f JOIN shopee_staging_upsert s ON external_id = transaction_id
), loaded AS (
    SELECT facts.*, modified_at < '2026-04-01' AS first_run,
        list_transform([commission, ofd_fees, revenue], lambda part: if(
            net_sales = 0,
            '0%',
            (sign(part) * sign(net_sales) * 0.01 * (
                ((abs(part) * 100)::HUGEINT * 20000 // nullif((abs(net_sales) * 100)::HUGEINT, 0) + 1) // 2
            )::BIGINT) || '%'
        )) AS shares
    FROM facts JOIN export_files ON file_id = first_file_id
)
SELECT f.platform, external_id, created_on, created_on::DATE AS transaction_date, year(created_on)::INT AS year,
    monthname(created_on) AS month, strftime(created_on, '%G-W%V') AS week, hour(created_on)::INT AS hour,
    coalesce(own_id, d.merchant_id, 'UNKNOWN') AS merchant_id, coalesce(d.group_code, 'UNKNOWN') AS group_code,
    coalesce(d.outlet_name, own_name) AS outlet_name, coalesce(d.branch_name, 'UNKNOWN') AS branch_name,
    store_name, f.status, gross_amount, discounts, net_sales, commission, ofd_fees, revenue,
    shares[1] AS gmv_vs_ofd_commission, shares[2] AS gmv_vs_ofd_fees, shares[3] AS gmv_vs_revenue
FROM loaded f LEFT JOIN dimensions d USING (store_id, first_run)
