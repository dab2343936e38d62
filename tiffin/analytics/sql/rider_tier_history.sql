WITH cleaned_orders AS $silver_orders,
month_ends AS (
    SELECT rider_id, worked.order_month, count(*) AS deliveries_to_date, $mean_rating::DECIMAL(3, 2) AS rating_to_date
    FROM (SELECT DISTINCT rider_id, order_month FROM cleaned_orders) AS worked
    JOIN cleaned_orders USING (rider_id)
    WHERE cleaned_orders.order_month <= worked.order_month
    GROUP BY 1, 2
),
rungs AS (
    SELECT
        *, ['Inactive', 'Active', 'Experienced', 'Elite'] AS ladder,
        CASE WHEN deliveries_to_date >= 50 AND rating_to_date >= 4.5 THEN 4
            WHEN deliveries_to_date >= 20 AND rating_to_date >= 3.5 THEN 3 ELSE 2 END AS rung,
        lag(rung, 1, 1) OVER (PARTITION BY rider_id ORDER BY order_month) AS rung_before
    FROM month_ends
)
SELECT
    rider_id, order_month, deliveries_to_date, rating_to_date,
    ladder[rung] AS rider_tier, ladder[rung_before] AS previous_tier,
    ['down', 'same', 'up'][2 + sign(rung - rung_before)] AS movement
FROM rungs
