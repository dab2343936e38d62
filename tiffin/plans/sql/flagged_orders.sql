-- The fact rows for cleaned_orders, which the including statement defines.
SELECT
    order_id, customer_id, rider_id, restaurant_id, order_datetime, order_date, order_month, order_hour,
    order_day_of_week, city, cuisine_type, payment_method, delivery_status, item_count, order_total, delivery_fee,
    grand_total, customer_rating,
    delivery_status = 'Delivered' AS is_delivered,
    delivery_status = 'Cancelled' AS is_cancelled,
    delivery_status = 'Failed Delivery' AS is_failed,
    customer_rating IS NOT NULL AS is_rated,
    if(order_hour IN (11, 12, 13), 'Lunch Rush', if(order_hour IN (17, 18, 19, 20), 'Dinner Rush', 'Off-Peak'))
        AS time_of_day_segment,
    isodow(order_date) >= 6 AS is_weekend,
    order_total > 500 AS is_high_value_order
FROM cleaned_orders
