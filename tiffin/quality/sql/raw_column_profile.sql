-- The outer joins give an empty table one row that isn't counted, so that its columns are listed too.
WITH records (table_name, names, cells) AS (
    SELECT 'raw_orders', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT *, 1 AS counted FROM raw_orders) RIGHT JOIN (SELECT 1 AS anchor) ON true
    UNION ALL SELECT 'raw_customers', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT *, 1 AS counted FROM raw_customers) RIGHT JOIN (SELECT 1 AS anchor) ON true
    UNION ALL SELECT 'raw_riders', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT *, 1 AS counted FROM raw_riders) RIGHT JOIN (SELECT 1 AS anchor) ON true
    UNION ALL SELECT 'raw_restaurants', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT *, 1 AS counted FROM raw_restaurants) RIGHT JOIN (SELECT 1 AS anchor) ON true
),
cells AS (
    SELECT
        *,
        column_name IN ('item_count', 'order_total', 'delivery_fee', 'customer_rating') AS is_number,
        column_name IN ('order_datetime', 'signup_date') AS is_time,
        NOT is_number AND NOT is_time AS is_text
    FROM (
        SELECT table_name, cells[-2] AS counted, unnest(names[:-3]) AS column_name, unnest(cells[:-3]) AS cell
        FROM records
    )
)
SELECT
    table_name, column_name,
    count(counted) AS row_count,
    count(counted) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') != '' AND (cell LIKE ' %' OR cell LIKE '% ')), NULL) AS padded_count,
    max(if(is_text, length(cell), NULL))::INTEGER AS max_length,
    min(if(is_number, cell, NULL)::DECIMAL(24, 6)) AS min_number,
    max(if(is_number, cell, NULL)::DECIMAL(24, 6)) AS max_number,
    min(if(is_time, cell, NULL)::TIMESTAMP) AS min_time,
    max(if(is_time, cell, NULL)::TIMESTAMP) AS max_time
FROM cells
GROUP BY table_name, column_name, is_text
