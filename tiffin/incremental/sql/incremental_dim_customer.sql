WITH cleaned_orders AS $merge_order_feed, master_rows AS $merge_customer_updates
SELECT * FROM $described_customers
