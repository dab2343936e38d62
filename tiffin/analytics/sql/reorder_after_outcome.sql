WITH cleaned_orders AS $silver_orders,
followed AS (
    SELECT
        judged.order_id,
        upper(judged.delivery_status) AS delivery_status,
        floor(judged.customer_rating)::INTEGER AS rating_band,
        min(later.order_date - judged.order_date) AS days,
        bool_or(later.restaurant_id = judged.restaurant_id) AS came_back_there
    FROM cleaned_orders AS judged
    LEFT JOIN cleaned_orders AS later
        ON later.customer_id = judged.customer_id AND later.order_date - judged.order_date BETWEEN 1 AND 30
    WHERE judged.customer_id IS NOT NULL AND judged.order_date < DATE '2024-12-02'
    GROUP BY 1, 2, 3
)
SELECT
    delivery_status, rating_band, count(*) AS orders, count(days) AS reordered,
    count(*) FILTER (came_back_there) AS same_restaurant, count(days) / count(*) AS reorder_rate,
    quantile_disc(days, 0.5)::INTEGER AS median_days
FROM followed
GROUP BY 1, 2
