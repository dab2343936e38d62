WITH order_records AS (FROM raw_orders),
settings AS (SELECT TIMESTAMP '2024-07-01' AS as_of, ['MANILA', 'QUEZON CITY', 'CEBU', 'PUERTO AÑILAO'] AS cities)
SELECT * FROM $winning_orders
