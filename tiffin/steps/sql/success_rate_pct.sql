SELECT rider_id, successful_deliveries, total_deliveries, success_rate_pct FROM $dim_rider
