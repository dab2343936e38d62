SELECT
    window_start, window_start + INTERVAL 24 HOURS AS window_end,
    count(*) AS records,
    count(*) FILTER (lacks_key) AS missing_key,
    count(*) FILTER (has_bad_time) AS bad_time,
    count(*) FILTER (lacks_key OR has_bad_time) AS rejected,
    rejected / records AS rejected_share,
    records >= 10 AND rejected * 10 > records AS is_alert
FROM (
    SELECT
        time_bucket(INTERVAL 6 HOURS, arrived_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        customer_id IS NULL OR rider_id IS NULL OR restaurant_id IS NULL AS lacks_key,
        order_datetime IS NULL OR order_datetime > TIMESTAMP '2025-02-01' AS has_bad_time
    FROM (SELECT DISTINCT * FROM order_feed)
)
GROUP BY window_start
