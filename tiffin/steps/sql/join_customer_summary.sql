SELECT * FROM $customer_attributes LEFT JOIN $customer_summary USING (customer_id)
