-- Every two restaurants with a customer in common, both ways round, with the sizes of their audiences.
WITH patrons AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS audience, count(DISTINCT customer_id) OVER () AS everyone
    FROM (SELECT DISTINCT customer_id, restaurant_id FROM $silver_orders)
    WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL
)
SELECT
    one.restaurant_id, other.restaurant_id AS other_restaurant_id, one.audience, other.audience AS other_audience,
    one.everyone, count(*) AS shared_customers
FROM patrons AS one
JOIN patrons AS other ON one.customer_id = other.customer_id AND one.restaurant_id != other.restaurant_id
GROUP BY ALL
