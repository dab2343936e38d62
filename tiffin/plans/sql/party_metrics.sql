-- The metrics of every customer, rider and restaurant in cleaned_orders, which the including statement defines.
SELECT
    role, id,
    count(*) AS orders,
    count(*) FILTER (delivery_status = 'Delivered') AS delivered,
    count(*) FILTER (delivery_status = 'Cancelled') AS cancelled,
    count(*) FILTER (delivery_status = 'Failed Delivery') AS failed,
    $delivered_percent::DECIMAL(5, 2) AS delivered_percent,
    sum(grand_total)::DECIMAL(28, 2) AS revenue,
    sum(delivery_fee)::DECIMAL(28, 2) AS fees,
    $mean_grand_total::DECIMAL(18, 2) AS mean_value,
    $mean_rating::DECIMAL(3, 2) AS mean_rating,
    count(DISTINCT customer_id) AS customers,
    first(city ORDER BY city_orders DESC, city) AS top_city,
    first(payment_method ORDER BY payment_orders DESC, payment_method) AS top_payment,
    min(order_date) AS first_date,
    max(order_date) AS last_date
FROM (
    SELECT
        *,
        count(city) OVER (PARTITION BY role, id, city) AS city_orders,
        count(payment_method) OVER (PARTITION BY role, id, payment_method) AS payment_orders
    FROM (
        SELECT
            *,
            unnest(['customer', 'rider', 'restaurant']) AS role,
            unnest([customer_id, rider_id, restaurant_id]) AS id
        FROM cleaned_orders
    )
    WHERE id IS NOT NULL
)
GROUP BY role, id
