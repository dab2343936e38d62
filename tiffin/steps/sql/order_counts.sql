WITH cleaned_orders AS $silver_orders
SELECT role, id, orders FROM $party_metrics
