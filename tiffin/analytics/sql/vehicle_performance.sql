SELECT
    vehicle, time_of_day_segment,
    count(*) AS orders,
    count(DISTINCT rider_id) AS riders,
    count(*) FILTER (is_delivered) AS delivered_orders,
    count(*) FILTER (is_failed) AS failed_orders,
    sum(delivery_fee)::DECIMAL(28, 2) AS fees,
    $delivered_percent::DECIMAL(5, 2) AS success_rate_pct,
    $mean_rating::DECIMAL(3, 2) AS avg_rating
FROM (
    SELECT
        *,
        ifnull(
            (SELECT min(nullif(upper(trim(vehicle, ' ')), '')) FROM raw_riders WHERE rider_id = fact.rider_id),
            'UNKNOWN'
        ) AS vehicle
    FROM $fct_delivery AS fact
)
GROUP BY vehicle, time_of_day_segment
