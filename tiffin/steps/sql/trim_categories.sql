SELECT
    order_id,
    cuisine_type AS raw_cuisine_type,
    trim(cuisine_type, ' ') AS cuisine_type,
    payment_method AS raw_payment_method,
    trim(payment_method, ' ') AS payment_method,
    delivery_status AS raw_delivery_status,
    trim(delivery_status, ' ') AS delivery_status
FROM raw_orders
