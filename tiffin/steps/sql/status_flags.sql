SELECT order_id, delivery_status, is_delivered, is_cancelled, is_failed FROM $fct_delivery
