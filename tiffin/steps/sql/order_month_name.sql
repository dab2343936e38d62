SELECT order_id, order_datetime, order_month_name FROM $silver_orders
