WITH cleaned_orders AS $silver_orders, master_rows AS (FROM raw_customers)
SELECT name AS object_name, layer, 'table' AS kind, row_count, amount FROM $table_totals
UNION ALL
SELECT 'bronze_orders', 'bronze', 'view', count(*), ifnull(sum(order_total), 0)::DECIMAL(28, 2) FROM raw_orders
UNION ALL SELECT 'bronze_customers', 'bronze', 'view', count(*), NULL FROM raw_customers
UNION ALL SELECT 'bronze_riders', 'bronze', 'view', count(*), NULL FROM raw_riders
UNION ALL SELECT 'bronze_restaurants', 'bronze', 'view', count(*), NULL FROM raw_restaurants
