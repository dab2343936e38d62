WITH records AS (FROM $valid_feed_records WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT
    setback.record_id, setback.order_id, setback.customer_id, setback.order_datetime,
    retry.record_id AS retry_record_id, retry.order_id AS retry_order_id, retry.order_datetime AS retry_datetime
FROM records AS setback
LEFT JOIN records AS retry
    ON retry.customer_id = setback.customer_id
    AND retry.order_id != setback.order_id
    AND retry.order_datetime > setback.order_datetime
    AND retry.order_datetime <= setback.order_datetime + INTERVAL 60 MINUTES
WHERE setback.delivery_status IN ('Cancelled', 'Failed Delivery')
