SELECT
    grouping(order_month, city, cuisine_type)::INTEGER AS rollup_level, order_month, city, cuisine_type,
    count(*) AS orders,
    sum(grand_total)::DECIMAL(28, 2) AS revenue,
    sum(delivery_fee)::DECIMAL(28, 2) AS fees,
    sum(if(delivery_status = 'Delivered', grand_total, 0))::DECIMAL(28, 2) AS delivered_revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM (SELECT * REPLACE (upper(city) AS city, upper(cuisine_type) AS cuisine_type) FROM $silver_orders)
GROUP BY CUBE (order_month, city, cuisine_type)
HAVING count(*) > 0
