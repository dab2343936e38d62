WITH cleaned_orders AS $silver_orders,
known (role, id) AS (
    SELECT 'customer', customer_id FROM raw_customers
    UNION SELECT 'rider', rider_id FROM raw_riders
    UNION SELECT 'restaurant', restaurant_id FROM raw_restaurants
)
SELECT
    role, id, orders, revenue, first_date AS first_order_date, last_date AS last_order_date,
    EXISTS (
        FROM known AS near WHERE near.role = used.role AND upper(trim(near.id, ' ')) = upper(used.id)
    ) AS has_near_match
FROM $party_metrics AS used
ANTI JOIN known USING (role, id)
