-- Orders and revenue for every city and every day from the first order to the last.
WITH placed AS (SELECT upper(city) AS city, order_date, grand_total FROM $silver_orders),
calendar AS (
    SELECT
        city,
        unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM placed))::DATE
            AS order_date
    FROM (SELECT DISTINCT city FROM placed)
)
SELECT city, order_date, count(grand_total) AS orders, ifnull(sum(grand_total), 0)::DECIMAL(28, 2) AS revenue
FROM calendar LEFT JOIN placed USING (city, order_date)
GROUP BY city, order_date
