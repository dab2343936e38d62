SELECT order_id, order_datetime, order_month FROM $silver_orders
