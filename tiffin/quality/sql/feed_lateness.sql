SELECT
    arrived_at::DATE AS arrival_date,
    count(*) AS records,
    sum(copies - 1)::BIGINT AS redeliveries,
    count(*) FILTER (delay IS NULL) AS undated,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 3600) AS late_over_hour,
    count(*) FILTER (delay > 86400) AS late_over_day,
    quantile_disc(delay, 0.5) FILTER (delay >= 0) AS median_delay_s,
    quantile_disc(delay, 0.95) FILTER (delay >= 0) AS p95_delay_s,
    max(delay) FILTER (delay >= 0) AS max_delay_s
FROM (
    SELECT
        record_id, arrived_at, count(*) AS copies,
        floor((epoch_us(arrived_at) - epoch_us(order_datetime)) / 1e6)::BIGINT AS delay
    FROM order_feed
    GROUP BY ALL
)
GROUP BY arrival_date
