WITH cleaned_orders AS $silver_orders
SELECT role, id, mean_value FROM $party_metrics
