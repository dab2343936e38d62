SELECT * FROM raw_riders
