SELECT order_id, order_datetime, order_date FROM $silver_orders
