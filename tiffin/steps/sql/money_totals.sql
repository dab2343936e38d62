WITH cleaned_orders AS $silver_orders
SELECT role, id, revenue, fees FROM $party_metrics
