SELECT * FROM $rider_attributes LEFT JOIN $rider_summary USING (rider_id)
