SELECT order_id, order_datetime, order_hour FROM $silver_orders
