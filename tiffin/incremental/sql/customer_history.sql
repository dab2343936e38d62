WITH events AS (
    (
        SELECT DISTINCT ON (customer_id) *, false AS is_deleted
        FROM raw_customers
        WHERE customer_id IS NOT NULL
        ORDER BY customer_name, city, phone, signup_date
    )
    UNION ALL BY NAME
    (SELECT DISTINCT ON (customer_id, changed_at) * FROM customer_updates ORDER BY update_id DESC)
),
changes AS (
    SELECT *, if(is_deleted, NULL, [customer_name, city, phone, signup_date::VARCHAR]) AS state
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    customer_id, (count(state) OVER life)::INTEGER AS version_no, customer_name, city, phone, signup_date,
    changed_at AS valid_from, lead(changed_at) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
