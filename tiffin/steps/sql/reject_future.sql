SELECT * FROM raw_orders WHERE order_datetime <= TIMESTAMP '2025-01-01'
