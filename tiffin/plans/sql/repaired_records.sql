-- The valid rows of order_records, repaired. The including statement defines order_records and settings.
SELECT order_records.* REPLACE (
    nullif(trim(customer_id, ' '), '') AS customer_id,
    nullif(trim(rider_id, ' '), '') AS rider_id,
    nullif(trim(restaurant_id, ' '), '') AS restaurant_id,
    CASE WHEN list_contains(cities, upper(trim(city, ' '))) THEN trim(city, ' ') ELSE 'Unknown' END AS city,
    trim(cuisine_type, ' ') AS cuisine_type,
    CASE WHEN item_count >= 1 THEN item_count ELSE 1 END AS item_count,
    (CASE WHEN order_total >= 0 THEN order_total ELSE 0 END)::DECIMAL(18, 2) AS order_total,
    (CASE WHEN delivery_fee >= 0 THEN delivery_fee ELSE 0 END)::DECIMAL(18, 2) AS delivery_fee,
    trim(payment_method, ' ') AS payment_method,
    trim(delivery_status, ' ') AS delivery_status,
    (CASE WHEN customer_rating BETWEEN 1 AND 5 THEN round(customer_rating, 1) END)::DECIMAL(2, 1) AS customer_rating
)
FROM order_records
JOIN settings ON order_datetime <= as_of
WHERE customer_id || rider_id || restaurant_id IS NOT NULL
