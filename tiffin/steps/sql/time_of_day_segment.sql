SELECT order_id, order_hour, time_of_day_segment FROM $fct_delivery
