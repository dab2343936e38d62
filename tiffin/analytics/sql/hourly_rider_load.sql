SELECT
    upper(city) AS city, date_trunc('hour', order_datetime) AS hour_start,
    count(*) AS orders,
    count(*) - count(rider_id) AS unassigned_orders,
    count(*) FILTER (delivery_status = 'Failed Delivery') AS failed_orders,
    count(DISTINCT rider_id) AS active_riders,
    count(rider_id) / nullif(active_riders, 0) AS orders_per_rider,
    list_max(map_values(histogram(rider_id)))::BIGINT AS busiest_rider_orders
FROM $silver_orders
GROUP BY 1, 2
