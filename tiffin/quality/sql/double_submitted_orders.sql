SELECT
    order_id, order_datetime, customer_id, restaurant_id, grand_total,
    lag(order_id) OVER alike AS previous_order_id,
    lag(order_datetime) OVER alike AS previous_datetime
FROM $silver_orders
WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL AND order_total > 0
WINDOW alike AS (PARTITION BY customer_id, restaurant_id, order_total ORDER BY order_datetime, order_id)
QUALIFY order_datetime <= previous_datetime + INTERVAL 120 SECONDS
