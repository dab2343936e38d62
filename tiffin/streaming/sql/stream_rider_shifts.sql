WITH spaced AS (
    SELECT
        rider_id, order_id, order_datetime,
        order_datetime > lag(order_datetime) OVER (PARTITION BY rider_id ORDER BY order_datetime) + INTERVAL 2 HOURS
            AS follows_break
    FROM $valid_feed_records
    WHERE rider_id IS NOT NULL
)
SELECT
    rider_id, min(order_datetime) AS shift_start, max(order_datetime) AS shift_end,
    count(*) AS records, count(DISTINCT order_id) AS orders
FROM (
    SELECT *, count(*) FILTER (follows_break) OVER (PARTITION BY rider_id ORDER BY order_datetime) AS shift FROM spaced
)
GROUP BY rider_id, shift
