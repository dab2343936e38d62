SELECT * RENAME (city AS base_city) FROM raw_restaurants
