SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (
    SELECT
        customer_id, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days, count(*) AS total_orders,
        sum(grand_total)::DECIMAL(28, 2) AS lifetime_value
    FROM $silver_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
