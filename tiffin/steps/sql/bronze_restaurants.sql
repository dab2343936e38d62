SELECT * FROM raw_restaurants
