WITH records (table_name, names, cells) AS (
    SELECT 'raw_orders', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_orders
    UNION ALL SELECT 'raw_customers', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_customers
    UNION ALL SELECT 'raw_riders', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_riders
    UNION ALL SELECT 'raw_restaurants', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_restaurants
)
SELECT
    table_name, id, row_count, len(versions) AS distinct_rows,
    ifnull(
        array_to_string(
            list_filter(names, lambda name, n: list_unique(list_transform(versions, lambda cells: [cells[n]])) > 1), ','
        ),
        ''
    ) AS conflicting_columns
FROM (
    SELECT table_name, names, cells[1] AS id, count(*) AS row_count, list(DISTINCT cells) AS versions
    FROM records
    GROUP BY ALL
    HAVING count(*) > 1
)
