-- The winning repaired version of each order, in the layout of the silver table.
SELECT
    order_id, order_datetime,
    order_datetime::DATE AS order_date,
    date_trunc('month', order_datetime)::DATE AS order_month,
    hour(order_datetime)::SMALLINT AS order_hour,
    strftime(order_datetime, '%a') AS order_day_of_week,
    rpad(monthname(order_datetime), 9, ' ') AS order_month_name,
    customer_id, rider_id, restaurant_id, city, cuisine_type, item_count, order_total, delivery_fee,
    (order_total + delivery_fee)::DECIMAL(18, 2) AS grand_total,
    payment_method, delivery_status, customer_rating
FROM $repaired_records
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_datetime DESC, order_total DESC, customer_id, rider_id, restaurant_id, city, cuisine_type,
        item_count, delivery_fee, payment_method, delivery_status, customer_rating
)
