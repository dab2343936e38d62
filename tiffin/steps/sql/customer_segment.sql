SELECT customer_id, total_orders, lifetime_value, customer_segment FROM $dim_customer
