-- The rider dimension for cleaned_orders, which the including statement defines.
SELECT
    rider_id, rider_name, city AS base_city, vehicle,
    ifnull(orders, 0) AS total_deliveries,
    ifnull(delivered, 0) AS successful_deliveries,
    ifnull(failed, 0) AS failed_deliveries,
    ifnull(cancelled, 0) AS cancelled_deliveries,
    ifnull(delivered_percent, 0)::DECIMAL(5, 2) AS success_rate_pct,
    mean_rating AS avg_customer_rating,
    ifnull(fees, 0) AS total_delivery_fees_earned,
    ifnull(customers, 0) AS unique_customers_served,
    top_city AS most_active_city,
    first_date AS first_delivery_date,
    last_date AS last_delivery_date,
    CASE WHEN id IS NULL THEN 'Inactive' WHEN orders >= 50 AND mean_rating >= 4.5 THEN 'Elite'
        WHEN orders >= 20 AND mean_rating >= 3.5 THEN 'Experienced' ELSE 'Active' END AS rider_tier
FROM raw_riders
LEFT JOIN $party_metrics ON role = 'rider' AND id = rider_id
