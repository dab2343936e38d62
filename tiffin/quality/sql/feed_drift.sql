WITH orders AS (
    SELECT true AS is_load, * FROM $stream_fact_upsert
    UNION ALL
    SELECT false, * FROM $fct_delivery
), described AS (
    SELECT is_load, upper(city) AS city, upper(cuisine_type) AS cuisine_type, upper(payment_method) AS payment_method,
           upper(delivery_status) AS delivery_status, time_of_day_segment,
           is_high_value_order::VARCHAR AS is_high_value_order, item_count::VARCHAR AS item_count,
           floor(customer_rating)::VARCHAR AS customer_rating
    FROM orders
), counts AS (
    SELECT attribute, value, count_if(NOT is_load) AS old, count_if(is_load) AS new,
           sum(count_if(NOT is_load)) OVER (PARTITION BY attribute) AS all_old,
           sum(count_if(is_load)) OVER (PARTITION BY attribute) AS all_new
    FROM described UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE is_load)))
    GROUP BY attribute, value
)
SELECT attribute, all_old::BIGINT AS history_orders, all_new::BIGINT AS load_orders,
       sum(abs(new / all_new - old / all_old)) OVER (PARTITION BY attribute) / 2 AS drift,
       (count_if(old = 0) OVER (PARTITION BY attribute))::BIGINT AS new_values,
       value AS moved_most, old / all_old AS history_share, new / all_new AS load_share
FROM counts
WHERE all_old > 0 AND all_new > 0
QUALIFY row_number() OVER (PARTITION BY attribute ORDER BY abs(new * all_old - old * all_new) DESC, value NULLS LAST) = 1
