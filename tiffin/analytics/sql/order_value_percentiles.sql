SELECT
    upper(city) AS city, upper(cuisine_type) AS cuisine_type,
    count(*) AS orders,
    quantile_disc(order_total, 0.25) AS p25,
    quantile_disc(order_total, 0.50) AS p50,
    quantile_disc(order_total, 0.75) AS p75,
    quantile_disc(order_total, 0.95) AS p95,
    quantile_disc(order_total, 0.99) AS p99,
    count(*) FILTER (order_total > 500) / count(*) AS high_value_share
FROM $silver_orders
GROUP BY 1, 2
