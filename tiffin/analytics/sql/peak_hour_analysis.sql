SELECT
    time_of_day_segment, is_weekend,
    count(*) AS orders,
    count(*) / sum(count(*)) OVER () AS order_share,
    sum(grand_total)::DECIMAL(28, 2) AS revenue,
    $mean_grand_total::DECIMAL(18, 2) AS avg_order_value,
    count(*) FILTER (is_delivered) AS delivered_orders,
    count(*) FILTER (is_cancelled) AS cancelled_orders,
    count(*) FILTER (is_failed) AS failed_orders,
    count(*) FILTER (is_high_value_order) AS high_value_orders,
    $delivered_percent::DECIMAL(5, 2) AS success_rate_pct,
    $mean_rating::DECIMAL(3, 2) AS avg_rating
FROM $fct_delivery
GROUP BY time_of_day_segment, is_weekend
