SELECT * EXCLUDE (is_delivered, is_cancelled, is_failed, is_rated, time_of_day_segment, is_weekend, is_high_value_order)
FROM $fct_delivery
