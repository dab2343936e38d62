WITH nulls_per_row (view_name, since_reload, nulls) AS (
    SELECT 'bronze_orders', false, 13 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) FROM raw_orders
    UNION ALL SELECT 'bronze_orders', true, 15 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) FROM order_feed
    UNION ALL SELECT 'bronze_customers', false, 5 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) FROM raw_customers
    UNION ALL SELECT 'bronze_riders', false, 4 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) FROM raw_riders
    UNION ALL SELECT 'bronze_restaurants', false, 4 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) FROM raw_restaurants
),
views (name, column_names) AS (
    VALUES
        ('bronze_orders', 'order_id,order_datetime,customer_id,rider_id,restaurant_id,city,cuisine_type,item_count,'
            || 'order_total,delivery_fee,payment_method,delivery_status,customer_rating'),
        ('bronze_customers', 'customer_id,customer_name,city,phone,signup_date'),
        ('bronze_riders', 'rider_id,rider_name,city,vehicle'),
        ('bronze_restaurants', 'restaurant_id,restaurant_name,cuisine_type,city')
)
SELECT phase, name AS view_name, count(nulls) AS row_count, ifnull(sum(nulls), 0)::BIGINT AS null_cells, column_names
FROM (SELECT *, unnest(['published', 'reloaded']) AS phase FROM views)
LEFT JOIN nulls_per_row ON view_name = name AND (phase = 'reloaded' OR NOT since_reload)
GROUP BY phase, name, column_names
