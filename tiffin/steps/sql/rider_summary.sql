WITH cleaned_orders AS $silver_orders
SELECT
    id AS rider_id, orders AS total_deliveries, delivered AS successful_deliveries, failed AS failed_deliveries,
    cancelled AS cancelled_deliveries, mean_rating AS avg_customer_rating, fees AS total_delivery_fees_earned,
    customers AS unique_customers_served, top_city AS most_active_city, first_date AS first_delivery_date,
    last_date AS last_delivery_date
FROM $party_metrics
WHERE role = 'rider'
