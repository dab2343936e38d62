WITH order_records AS (FROM raw_orders UNION ALL SELECT * EXCLUDE (record_id, arrived_at) FROM order_feed),
settings AS (SELECT TIMESTAMP '2025-02-01' AS as_of, $service_area AS cities)
SELECT * FROM $winning_orders
