WITH placed AS (
    SELECT
        customer_id, order_month, grand_total,
        min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
        datediff('month', cohort_month, order_month)::INTEGER AS months_since
    FROM $silver_orders
    WHERE customer_id IS NOT NULL
),
calendar AS (
    SELECT
        cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(order_month) FROM placed))))::INTEGER
            AS months_since
    FROM placed
    GROUP BY cohort_month
)
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(28, 2) AS cumulative_revenue
FROM (
    SELECT
        cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
        active_customers / cohort_size AS retention, ifnull(sum(grand_total), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN placed USING (cohort_month, months_since)
    GROUP BY 1, 2, 3
)
