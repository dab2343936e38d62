SELECT
    order_id,
    order_total AS raw_order_total,
    if(order_total >= 0, order_total, 0)::DECIMAL(18, 2) AS order_total
FROM raw_orders
