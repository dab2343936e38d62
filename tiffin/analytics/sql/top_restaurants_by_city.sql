SELECT
    order_month, city,
    (row_number() OVER (market ORDER BY revenue DESC, orders DESC, restaurant_id))::INTEGER AS revenue_rank,
    restaurant_id,
    (SELECT min(restaurant_name) FROM raw_restaurants WHERE restaurant_id = sales.restaurant_id) AS restaurant_name,
    orders, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER market, 0)::DOUBLE AS revenue_share
FROM (
    SELECT
        order_month, upper(city) AS city, restaurant_id, count(*) AS orders, sum(grand_total)::DECIMAL(28, 2) AS revenue
    FROM $silver_orders
    WHERE restaurant_id IS NOT NULL
    GROUP BY 1, 2, 3
) AS sales
WINDOW market AS (PARTITION BY order_month, city)
QUALIFY revenue_rank <= 10
