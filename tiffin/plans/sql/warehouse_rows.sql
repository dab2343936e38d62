-- Every row of the nine published objects as text, for the raw tables that the including statement sees.
SELECT 'bronze_orders' AS object_name, to_json(stored)::VARCHAR AS content FROM raw_orders AS stored
UNION ALL SELECT 'bronze_customers', to_json(stored) FROM raw_customers AS stored
UNION ALL SELECT 'bronze_riders', to_json(stored) FROM raw_riders AS stored
UNION ALL SELECT 'bronze_restaurants', to_json(stored) FROM raw_restaurants AS stored
UNION ALL SELECT 'silver_orders', to_json(stored) FROM $silver_orders AS stored
UNION ALL SELECT 'fct_delivery', to_json(stored) FROM $fct_delivery AS stored
UNION ALL SELECT 'dim_customer', to_json(stored) FROM $dim_customer AS stored
UNION ALL SELECT 'dim_rider', to_json(stored) FROM $dim_rider AS stored
UNION ALL SELECT 'dim_restaurant', to_json(stored) FROM $dim_restaurant AS stored
