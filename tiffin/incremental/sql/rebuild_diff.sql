SELECT
    later.order_id,
    if(earlier.order_datetime IS NULL, 'inserted', 'updated') AS change_type,
    CASE WHEN change_type = 'updated' THEN concat_ws(
        ',',
        if(earlier.order_datetime IS DISTINCT FROM later.order_datetime, 'order_datetime', NULL),
        if(earlier.customer_id IS DISTINCT FROM later.customer_id, 'customer_id', NULL),
        if(earlier.rider_id IS DISTINCT FROM later.rider_id, 'rider_id', NULL),
        if(earlier.restaurant_id IS DISTINCT FROM later.restaurant_id, 'restaurant_id', NULL),
        if(earlier.city IS DISTINCT FROM later.city, 'city', NULL),
        if(earlier.cuisine_type IS DISTINCT FROM later.cuisine_type, 'cuisine_type', NULL),
        if(earlier.item_count IS DISTINCT FROM later.item_count, 'item_count', NULL),
        if(earlier.order_total IS DISTINCT FROM later.order_total, 'order_total', NULL),
        if(earlier.delivery_fee IS DISTINCT FROM later.delivery_fee, 'delivery_fee', NULL),
        if(earlier.payment_method IS DISTINCT FROM later.payment_method, 'payment_method', NULL),
        if(earlier.delivery_status IS DISTINCT FROM later.delivery_status, 'delivery_status', NULL),
        if(earlier.customer_rating IS DISTINCT FROM later.customer_rating, 'customer_rating', NULL)
    ) END AS changed_columns,
    earlier.order_month AS old_order_month, later.order_month AS new_order_month,
    earlier.grand_total AS old_grand_total, later.grand_total AS new_grand_total,
    earlier.delivery_status AS old_delivery_status, later.delivery_status AS new_delivery_status
FROM $merge_order_feed AS later
LEFT JOIN $silver_orders AS earlier ON earlier.order_id IS NOT DISTINCT FROM later.order_id
WHERE changed_columns IS DISTINCT FROM ''
