WITH order_records AS (FROM order_feed),
settings AS (SELECT TIMESTAMP '2025-02-01' AS as_of, $service_area AS cities),
cleaned_orders AS $winning_orders
SELECT * FROM $flagged_orders
