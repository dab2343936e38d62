SELECT * RENAME (city AS home_city) FROM raw_customers
