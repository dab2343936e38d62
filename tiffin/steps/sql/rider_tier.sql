SELECT rider_id, total_deliveries, avg_customer_rating, rider_tier FROM $dim_rider
