SELECT * FROM $restaurant_attributes LEFT JOIN $restaurant_summary USING (restaurant_id)
