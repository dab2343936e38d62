SELECT * FROM raw_orders WHERE customer_id || rider_id || restaurant_id IS NOT NULL
