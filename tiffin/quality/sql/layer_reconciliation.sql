WITH fact AS $silver_orders,
raw AS (
    SELECT
        (customer_id || rider_id || restaurant_id IS NOT NULL AND order_datetime <= TIMESTAMP '2025-01-01') IS TRUE
            AS is_valid,
        order_total < 0 OR delivery_fee < 0 AS is_negative,
        ifnull(order_total, 0) + ifnull(delivery_fee, 0) AS raw_amount,
        greatest(order_total, 0) + greatest(delivery_fee, 0) AS clean_amount
    FROM raw_orders
),
lines (line, orders, amount) AS (
    SELECT 'raw', count(*), sum(raw_amount) FROM raw
    UNION ALL SELECT 'invalid', count(*), sum(raw_amount) FROM raw WHERE NOT is_valid
    UNION ALL SELECT 'repaired', count(*), sum(clean_amount - raw_amount) FROM raw WHERE is_valid AND is_negative
    UNION ALL SELECT 'superseded', count(*), sum(clean_amount)
    FROM (SELECT clean_amount FROM raw WHERE is_valid EXCEPT ALL SELECT grand_total FROM fact)
    UNION ALL SELECT 'fact', count(*), sum(grand_total) FROM fact
    UNION ALL SELECT 'customer_unmatched', count(*), sum(grand_total)
    FROM fact ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'customer_recounted', count(*), sum(grand_total)
    FROM fact JOIN (FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id) > 1) USING (customer_id)
    UNION ALL SELECT 'dim_customer', sum(total_orders), sum(lifetime_value) FROM $dim_customer
    UNION ALL SELECT 'restaurant_unmatched', count(*), sum(grand_total)
    FROM fact ANTI JOIN raw_restaurants USING (restaurant_id)
    UNION ALL SELECT 'restaurant_recounted', count(*), sum(grand_total)
    FROM fact
    JOIN (FROM raw_restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id) > 1) USING (restaurant_id)
    UNION ALL SELECT 'dim_restaurant', sum(total_orders), sum(total_revenue) FROM $dim_restaurant
)
SELECT line, ifnull(orders, 0)::BIGINT AS orders, ifnull(amount, 0)::DECIMAL(28, 2) AS amount FROM lines
