-- The customer dimension for master_rows and cleaned_orders, which the including statement defines.
SELECT
    customer_id, customer_name, city AS home_city, phone, signup_date,
    ifnull(orders, 0) AS total_orders,
    ifnull(revenue, 0) AS lifetime_value,
    ifnull(mean_value, 0) AS avg_order_value,
    mean_rating AS avg_rating_given,
    first_date AS first_order_date,
    last_date AS last_order_date,
    ifnull(delivered, 0) AS delivered_orders,
    ifnull(cancelled, 0) AS cancelled_orders,
    top_payment AS preferred_payment,
    top_city AS most_ordered_from_city,
    CASE WHEN id IS NULL THEN 'Inactive' WHEN revenue < 3000 THEN 'New' WHEN revenue < 10000 THEN 'Regular'
        ELSE 'VIP' END AS customer_segment
FROM master_rows
LEFT JOIN $party_metrics ON role = 'customer' AND id = customer_id
