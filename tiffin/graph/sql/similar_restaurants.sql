SELECT
    restaurant_id AS restaurant_id_a, other_restaurant_id AS restaurant_id_b, shared_customers,
    shared_customers / (audience + other_audience - shared_customers) AS similarity
FROM $audience_overlaps
WHERE restaurant_id < other_restaurant_id
    AND least(audience, other_audience) >= 5
    AND shared_customers * 10 >= (audience + other_audience - shared_customers) * 3
