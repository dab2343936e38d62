WITH judged AS (
    SELECT
        order_id, order_datetime,
        nullif(trim(customer_id, ' '), '') AS customer_id,
        nullif(trim(rider_id, ' '), '') AS rider_id,
        nullif(trim(restaurant_id, ' '), '') AS restaurant_id,
        greatest(order_total, 0)::DECIMAL(18, 2) AS order_total,
        CASE
            WHEN raw_orders.customer_id IS NULL THEN 'null_customer'
            WHEN raw_orders.rider_id IS NULL THEN 'null_rider'
            WHEN raw_orders.restaurant_id IS NULL THEN 'null_restaurant'
            WHEN order_datetime IS NULL THEN 'null_datetime'
            WHEN order_datetime > TIMESTAMP '2025-01-01' THEN 'future_datetime'
            ELSE 'superseded'
        END AS reason
    FROM raw_orders
)
SELECT * FROM judged
EXCEPT ALL
SELECT order_id, order_datetime, customer_id, rider_id, restaurant_id, order_total, 'superseded' FROM $silver_orders
