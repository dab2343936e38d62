SELECT
    order_id,
    item_count AS raw_item_count,
    if(item_count >= 1, item_count, 1) AS item_count
FROM raw_orders
