SELECT customer_id, customer_name, city, phone, signup_date, changed_at
FROM (SELECT DISTINCT ON (customer_id) * FROM customer_updates ORDER BY changed_at DESC, update_id DESC)
WHERE NOT is_deleted
UNION ALL
SELECT *, NULL FROM raw_customers ANTI JOIN customer_updates USING (customer_id)
