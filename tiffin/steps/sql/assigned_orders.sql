SELECT * FROM $silver_orders WHERE rider_id IS NOT NULL
