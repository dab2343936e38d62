WITH cleaned_orders AS $silver_orders
SELECT role, id, delivered, cancelled, failed FROM $party_metrics
