WITH cleaned_orders AS $silver_orders,
compared (order_id, check_name, order_value, master_value) AS (
    SELECT order_id, 'city', nullif(upper(placed.city), 'UNKNOWN'), upper(trim(master.city, ' '))
    FROM cleaned_orders AS placed JOIN raw_customers AS master USING (customer_id)
    UNION ALL
    SELECT order_id, 'cuisine', upper(placed.cuisine_type), upper(trim(master.cuisine_type, ' '))
    FROM cleaned_orders AS placed JOIN raw_restaurants AS master USING (restaurant_id)
)
SELECT order_id, check_name, order_value, min(master_value) AS master_value
FROM compared
WHERE order_value != '' AND compared.master_value != ''
GROUP BY ALL
HAVING bool_and(order_value != compared.master_value)
UNION ALL
SELECT order_id, 'before_signup', order_date::VARCHAR, min(signup_date)::VARCHAR
FROM cleaned_orders JOIN raw_customers USING (customer_id)
GROUP BY order_id, order_date
HAVING order_date < min(signup_date)
