SELECT order_id, order_datetime, order_day_of_week FROM $silver_orders
