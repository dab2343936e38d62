SELECT
    order_id,
    delivery_fee AS raw_delivery_fee,
    if(delivery_fee >= 0, delivery_fee, 0)::DECIMAL(18, 2) AS delivery_fee
FROM raw_orders
