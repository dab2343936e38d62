SELECT
    order_id,
    city AS raw_city,
    if(list_contains($service_area, upper(trim(city, ' '))), trim(city, ' '), 'Unknown') AS city
FROM raw_orders
