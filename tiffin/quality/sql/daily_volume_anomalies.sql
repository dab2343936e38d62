SELECT
    city, order_date, orders,
    avg(orders) OVER baseline AS baseline_mean,
    stddev_samp(orders) OVER baseline AS baseline_sd,
    CASE WHEN abs(orders - baseline_mean) <= 3 * baseline_sd + 1e-9 THEN 'normal'
        WHEN orders > baseline_mean THEN 'high' ELSE 'low' END AS verdict
FROM $daily_city_totals
WINDOW baseline AS (PARTITION BY city ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 28
