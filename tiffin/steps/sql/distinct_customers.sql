WITH cleaned_orders AS $silver_orders
SELECT role, id, customers AS distinct_customer_id FROM $party_metrics WHERE role != 'customer'
