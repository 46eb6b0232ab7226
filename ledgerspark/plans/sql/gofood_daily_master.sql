SELECT store_id, range_start, range_end, day, outlet_name,
    trunc(d.gross)::BIGINT AS gross, trunc(d.net)::BIGINT AS net, trunc(commission)::BIGINT AS commission,
    trunc(ads)::BIGINT AS ads, trunc(d.gross - d.net)::BIGINT AS deduction, d.orders::BIGINT AS orders,
    d.cancelled::BIGINT AS cancelled, (d.orders + d.cancelled)::BIGINT AS total_orders,
    if(d.orders = 0, 0, trunc(d.gross / d.orders))::BIGINT AS order_value
FROM store_days d LEFT JOIN gofood_outlets USING (store_id)
