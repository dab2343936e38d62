WITH master_rows AS (FROM raw_customers),
earlier AS (
    WITH order_records AS (FROM raw_orders),
    settings AS (SELECT TIMESTAMP '2024-12-01' AS as_of, $service_area AS cities),
    cleaned_orders AS $winning_orders
    SELECT name AS table_name, TIMESTAMP '2024-12-01' AS as_of, row_count, amount FROM $table_totals
),
later AS (
    WITH cleaned_orders AS $silver_orders
    SELECT name AS table_name, TIMESTAMP '2025-01-01' AS as_of, row_count, amount FROM $table_totals
)
SELECT 'stopped' AS phase, * FROM earlier WHERE table_name LIKE 'dim%'
UNION ALL SELECT 'stopped', * FROM later WHERE table_name NOT LIKE 'dim%'
UNION ALL SELECT 'resumed', * FROM later
