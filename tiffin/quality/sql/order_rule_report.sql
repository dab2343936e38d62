SELECT rule, violations, checked_rows, violations / nullif(checked_rows, 0) AS violation_share
FROM (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (customer_id IS NULL) AS null_customer,
        count(*) FILTER (rider_id IS NULL) AS null_rider,
        count(*) FILTER (restaurant_id IS NULL) AS null_restaurant,
        count(*) FILTER (order_datetime IS NULL) AS null_datetime,
        count(*) FILTER ('' IN (trim(customer_id, ' '), trim(rider_id, ' '), trim(restaurant_id, ' '))) AS blank_key,
        count(*) FILTER (order_datetime > TIMESTAMP '2025-01-01') AS future_datetime,
        count(*) FILTER (list_contains($service_area, upper(trim(city, ' '))) IS NOT TRUE) AS invalid_city,
        count(*) FILTER (item_count IS NULL OR item_count < 1) AS bad_item_count,
        count(*) FILTER (order_total IS NULL OR order_total < 0) AS bad_order_total,
        count(*) FILTER (delivery_fee IS NULL OR delivery_fee < 0) AS bad_delivery_fee,
        count(*) FILTER (customer_rating NOT BETWEEN 1 AND 5) AS bad_rating,
        count(*) - count(DISTINCT [order_id]) AS duplicate_order
    FROM raw_orders
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (checked_rows))))
