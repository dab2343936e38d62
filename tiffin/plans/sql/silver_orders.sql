WITH order_records AS (FROM raw_orders),
settings AS (SELECT TIMESTAMP '2025-01-01' AS as_of, $service_area AS cities)
SELECT * FROM $winning_orders
