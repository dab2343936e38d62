WITH fact AS $fct_delivery,
ids (table_name, id) AS (
    SELECT 'fct_delivery', order_id FROM fact
    UNION ALL SELECT 'dim_customer', customer_id FROM raw_customers
    UNION ALL SELECT 'dim_rider', rider_id FROM raw_riders
    UNION ALL SELECT 'dim_restaurant', restaurant_id FROM raw_restaurants
),
key_tests AS (
    SELECT
        table_name, column_name, unnest(['not_null', 'unique']) AS test, count(copies) AS tested_rows,
        unnest([count(copies) - count(id), count(*) FILTER (copies > 1)]) AS failures
    FROM (
        VALUES ('fct_delivery', 'order_id'), ('dim_customer', 'customer_id'), ('dim_rider', 'rider_id'),
            ('dim_restaurant', 'restaurant_id')
    ) AS tested (table_name, column_name)
    LEFT JOIN (SELECT *, count(id) OVER (PARTITION BY table_name, id) AS copies FROM ids) USING (table_name)
    GROUP BY table_name, column_name
),
fact_tests (column_name, test, failures) AS (
    SELECT 'customer_id', 'not_null', count(*) FROM fact WHERE customer_id IS NULL
    UNION ALL SELECT 'rider_id', 'not_null', count(*) FROM fact WHERE rider_id IS NULL
    UNION ALL SELECT 'restaurant_id', 'not_null', count(*) FROM fact WHERE restaurant_id IS NULL
    UNION ALL
    SELECT 'customer_id', 'relationship', count(customer_id) FROM fact ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'rider_id', 'relationship', count(rider_id) FROM fact ANTI JOIN raw_riders USING (rider_id)
    UNION ALL SELECT 'restaurant_id', 'relationship', count(restaurant_id)
    FROM fact ANTI JOIN raw_restaurants USING (restaurant_id)
    UNION ALL SELECT 'delivery_status', 'accepted_values', count(*)
    FROM fact WHERE delivery_status NOT IN ('Delivered', 'Cancelled', 'Failed Delivery', 'Returned to Rider')
    UNION ALL SELECT 'item_count', 'range', count(*) FROM fact WHERE item_count < 1
    UNION ALL SELECT 'order_total', 'range', count(*) FROM fact WHERE order_total < 0
    UNION ALL SELECT 'delivery_fee', 'range', count(*) FROM fact WHERE delivery_fee < 0
    UNION ALL SELECT 'customer_rating', 'range', count(*) FROM fact WHERE customer_rating NOT BETWEEN 1 AND 5
)
SELECT *, failures = 0 AS passed
FROM (
    FROM key_tests
    UNION ALL SELECT 'fct_delivery', column_name, test, (SELECT count(*) FROM fact), failures FROM fact_tests
)
