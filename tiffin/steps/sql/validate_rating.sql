SELECT
    order_id,
    customer_rating AS raw_customer_rating,
    if(customer_rating BETWEEN 1 AND 5, round(customer_rating, 1), NULL)::DECIMAL(2, 1) AS customer_rating
FROM raw_orders
