WITH cleaned_orders AS $silver_orders
SELECT role, id, first_date, last_date FROM $party_metrics
