SELECT order_id, order_day_of_week, is_weekend FROM $fct_delivery
