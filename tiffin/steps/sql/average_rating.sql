WITH cleaned_orders AS $silver_orders
SELECT role, id, mean_rating FROM $party_metrics
