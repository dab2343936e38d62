SELECT
    order_id,
    order_datetime AS raw_order_datetime,
    order_datetime::TIMESTAMP AS order_datetime
FROM raw_orders
