SELECT *, (sum(fees_earned) OVER (PARTITION BY rider_id ORDER BY week_start))::DECIMAL(28, 2) AS fees_to_date
FROM (
    SELECT
        rider_id, date_trunc('week', order_date)::DATE AS week_start,
        count(*) AS deliveries,
        count(DISTINCT order_date)::INTEGER AS active_days,
        sum(delivery_fee)::DECIMAL(28, 2) AS fees_earned,
        sum(if(delivery_status = 'Delivered', delivery_fee, 0))::DECIMAL(28, 2) AS delivered_fees
    FROM $silver_orders
    WHERE rider_id IS NOT NULL
    GROUP BY 1, 2
)
