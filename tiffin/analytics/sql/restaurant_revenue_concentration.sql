SELECT
    restaurant_id, revenue,
    row_number() OVER ranking AS revenue_rank,
    (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue,
    cumulative_revenue::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
    CASE WHEN cumulative_revenue - revenue < 0.80 * total THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM (
    SELECT restaurant_id, sum(grand_total)::DECIMAL(28, 2) AS revenue, sum(sum(grand_total)) OVER () AS total
    FROM $silver_orders
    WHERE restaurant_id IS NOT NULL
    GROUP BY restaurant_id
)
WINDOW ranking AS (ORDER BY revenue DESC, restaurant_id)
