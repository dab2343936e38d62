SELECT order_id, order_total, delivery_fee, grand_total FROM $silver_orders
