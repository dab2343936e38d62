WITH visits AS (
    SELECT DISTINCT
        upper(city) AS city, customer_id, order_date AS visited,
        min(order_date) OVER (PARTITION BY upper(city), customer_id) AS first_visit
    FROM $silver_orders
    WHERE customer_id IS NOT NULL
),
calendar AS (
    SELECT
        city,
        unnest((SELECT generate_series(min(visited), max(visited), INTERVAL 1 DAY) FROM visits))::DATE AS order_date
    FROM (SELECT DISTINCT city FROM visits)
)
SELECT
    calendar.city, order_date,
    count(DISTINCT customer_id) FILTER (first_visit = order_date) AS first_time_customers,
    count(DISTINCT customer_id) FILTER (visited = order_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (visited > order_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM calendar
LEFT JOIN visits ON visits.city = calendar.city AND visited BETWEEN order_date - 29 AND order_date
GROUP BY 1, 2
