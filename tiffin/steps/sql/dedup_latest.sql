SELECT * EXCLUDE (order_date, order_month, order_hour, order_day_of_week, order_month_name, grand_total)
FROM $silver_orders
