WITH cleaned_orders AS $silver_orders
SELECT
    id AS restaurant_id, orders AS total_orders, delivered AS successful_orders, revenue AS total_revenue,
    mean_value AS avg_order_value, mean_rating AS avg_rating_received, customers AS unique_customers,
    top_city AS most_common_delivery_city, first_date AS first_order_date, last_date AS last_order_date
FROM $party_metrics
WHERE role = 'restaurant'
