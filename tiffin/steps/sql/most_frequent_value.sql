WITH cleaned_orders AS $silver_orders
SELECT role, id, top_city, top_payment AS top_payment_method FROM $party_metrics
