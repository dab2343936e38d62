SELECT
    *,
    (sum(revenue) OVER (days ROWS 6 PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY city, date_trunc('month', order_date) ORDER BY order_date))::DECIMAL(28, 2)
        AS revenue_month_to_date,
    lag(revenue, 7) OVER days AS revenue_week_ago,
    revenue::DOUBLE / nullif(revenue_week_ago, 0)::DOUBLE AS week_over_week
FROM $daily_city_totals
WINDOW days AS (PARTITION BY city ORDER BY order_date)
