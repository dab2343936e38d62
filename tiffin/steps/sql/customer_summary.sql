WITH cleaned_orders AS $silver_orders
SELECT
    id AS customer_id, orders AS total_orders, revenue AS lifetime_value, mean_value AS avg_order_value,
    mean_rating AS avg_rating_given, first_date AS first_order_date, last_date AS last_order_date,
    delivered AS delivered_orders, cancelled AS cancelled_orders, top_payment AS preferred_payment,
    top_city AS most_ordered_from_city
FROM $party_metrics
WHERE role = 'customer'
