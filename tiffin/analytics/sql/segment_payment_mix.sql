SELECT *, orders / sum(orders) OVER (PARTITION BY customer_segment) AS order_share
FROM (
    SELECT
        ifnull(customer_segment, 'Unmatched') AS customer_segment, upper(payment_method) AS payment_method,
        count(*) AS orders,
        count(DISTINCT customer_id) AS customers,
        count(*) FILTER (delivery_status = 'Cancelled') AS cancelled_orders,
        sum(grand_total)::DECIMAL(28, 2) AS revenue
    FROM $silver_orders
    LEFT JOIN (SELECT DISTINCT customer_id, customer_segment FROM $dim_customer) USING (customer_id)
    GROUP BY 1, 2
)
