SELECT
    record_id, arrived_at, order_id, order_datetime, customer_id, rider_id, restaurant_id, city, delivery_status,
    (order_total + delivery_fee)::DECIMAL(18, 2) AS grand_total, customer_segment, rider_tier, restaurant_tier
FROM $valid_feed_records
LEFT JOIN (SELECT DISTINCT customer_id, customer_segment FROM $dim_customer) USING (customer_id)
LEFT JOIN (SELECT DISTINCT rider_id, rider_tier FROM $dim_rider) USING (rider_id)
LEFT JOIN (SELECT DISTINCT restaurant_id, restaurant_tier FROM $dim_restaurant) USING (restaurant_id)
