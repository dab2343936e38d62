SELECT restaurant_id, total_orders, avg_rating_received, restaurant_tier FROM $dim_restaurant
