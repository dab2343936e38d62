SELECT
    upper(city) AS city, date_trunc('hour', order_datetime) AS hour_start,
    count(*) AS orders,
    sum(grand_total)::DECIMAL(28, 2) AS revenue,
    count(*) FILTER (is_delivered) AS delivered_orders,
    count(*) FILTER (is_cancelled) AS cancelled_orders,
    count(*) FILTER (is_failed) AS failed_orders
FROM $stream_fact_upsert
GROUP BY 1, 2
