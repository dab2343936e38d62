WITH cleaned_orders AS $silver_orders,
customer_months AS (
    SELECT
        customer_id,
        unnest(generate_series(min(order_month), (SELECT max(order_month) FROM cleaned_orders), INTERVAL 1 MONTH))::DATE
            AS order_month
    FROM cleaned_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
month_ends AS (
    SELECT
        customer_id, order_month, ifnull(sum(grand_total), 0) AS spent,
        sum(sum(grand_total)) OVER (PARTITION BY customer_id ORDER BY order_month) AS so_far,
        CASE WHEN so_far < 3000 THEN 'New' WHEN so_far < 10000 THEN 'Regular' ELSE 'VIP' END AS to_segment
    FROM customer_months LEFT JOIN cleaned_orders USING (customer_id, order_month)
    GROUP BY customer_id, order_month
)
SELECT order_month, from_segment, to_segment, count(*) AS customers, sum(spent)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT *, lag(to_segment, 1, 'Inactive') OVER (PARTITION BY customer_id ORDER BY order_month) AS from_segment
    FROM month_ends
)
GROUP BY ALL
