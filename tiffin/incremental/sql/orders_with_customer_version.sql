WITH versions AS $customer_history
SELECT
    order_id, order_datetime, placed.customer_id, grand_total,
    at_the_time.version_no, at_the_time.city AS home_city, latest.city AS current_home_city
FROM $silver_orders AS placed
LEFT JOIN versions AS at_the_time
    ON at_the_time.customer_id = placed.customer_id
    AND ifnull(at_the_time.valid_from, '-infinity') <= order_datetime
    AND ifnull(at_the_time.valid_to, 'infinity') > order_datetime
LEFT JOIN versions AS latest ON latest.customer_id = placed.customer_id AND latest.is_current
