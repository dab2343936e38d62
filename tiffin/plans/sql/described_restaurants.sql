-- The restaurant dimension for cleaned_orders, which the including statement defines.
SELECT
    restaurant_id, restaurant_name, cuisine_type, city AS base_city,
    ifnull(orders, 0) AS total_orders,
    ifnull(delivered, 0) AS successful_orders,
    ifnull(revenue, 0) AS total_revenue,
    ifnull(mean_value, 0) AS avg_order_value,
    mean_rating AS avg_rating_received,
    ifnull(customers, 0) AS unique_customers,
    top_city AS most_common_delivery_city,
    first_date AS first_order_date,
    last_date AS last_order_date,
    CASE WHEN id IS NULL THEN 'New / Inactive' WHEN orders >= 30 AND mean_rating >= 4.5 THEN 'Top Rated'
        WHEN orders >= 15 THEN 'Popular' ELSE 'Active' END AS restaurant_tier
FROM raw_restaurants
LEFT JOIN $party_metrics ON role = 'restaurant' AND id = restaurant_id
