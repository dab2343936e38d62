SELECT
    order_id,
    customer_id AS raw_customer_id,
    nullif(trim(customer_id, ' '), '') AS customer_id,
    rider_id AS raw_rider_id,
    nullif(trim(rider_id, ' '), '') AS rider_id,
    restaurant_id AS raw_restaurant_id,
    nullif(trim(restaurant_id, ' '), '') AS restaurant_id
FROM raw_orders
