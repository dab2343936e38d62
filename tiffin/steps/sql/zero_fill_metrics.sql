SELECT * EXCLUDE (customer_segment) FROM $dim_customer
