SELECT order_id, order_total, is_high_value_order FROM $fct_delivery
