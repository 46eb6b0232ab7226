SELECT store_id, range_start, range_end, day, coalesce(outlet_name, '') AS outlet_name,
    gross, commission, ads, orders, cancelled
FROM gofood_daily_master WHERE [gross, commission, ads, orders, cancelled] <> [0, 0, 0, 0, 0]
