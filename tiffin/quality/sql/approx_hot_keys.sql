-- Only the search for candidates is approximate; the counts that are returned are exact.
SELECT column_name, id, count(*) AS estimated_rows, (SELECT count(*) FROM raw_orders) AS total_rows
FROM raw_orders UNPIVOT (id FOR column_name IN (order_id, customer_id, rider_id, restaurant_id))
GROUP BY column_name, id
HAVING count(*) * 200 >= (SELECT count(*) FROM raw_orders)
