WITH cleaned_orders AS $silver_orders
SELECT * FROM $flagged_orders
