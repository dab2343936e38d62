WITH cleaned_orders AS $merge_order_feed
SELECT * FROM $described_restaurants
