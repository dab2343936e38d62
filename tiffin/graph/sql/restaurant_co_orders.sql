SELECT
    restaurant_id,
    (row_number() OVER (PARTITION BY restaurant_id ORDER BY shared_customers DESC, other_restaurant_id))::INTEGER
        AS neighbour_rank,
    other_restaurant_id, shared_customers,
    shared_customers / audience AS confidence,
    confidence * everyone / other_audience AS lift
FROM $audience_overlaps
WHERE shared_customers >= 3
QUALIFY neighbour_rank <= 5
