WITH cleaned_orders AS $merge_order_feed, master_rows AS $merge_customer_updates
SELECT name AS object_name, layer, 'table' AS kind, row_count, amount FROM $table_totals
