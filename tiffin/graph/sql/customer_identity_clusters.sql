WITH RECURSIVE traits AS (
    SELECT customer_id, ['phone', digits] AS trait
    FROM (SELECT customer_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits FROM raw_customers)
    WHERE length(digits) = 10 AND digits != repeat(digits[1], 10)
    UNION
    SELECT customer_id, ['name', lower(trim(customer_name, ' ')), lower(trim(city, ' '))]
    FROM raw_customers
    WHERE trim(customer_name, ' ') != '' AND trim(city, ' ') != ''
),
links AS (
    SELECT DISTINCT one.customer_id AS reached, other.customer_id AS neighbour
    FROM traits AS one JOIN traits AS other ON one.trait = other.trait AND one.customer_id != other.customer_id
),
chains AS (
    SELECT customer_id, customer_id AS reached FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, neighbour FROM chains JOIN links USING (reached)
)
SELECT
    chains.customer_id, min(reached) AS person_id, count(DISTINCT reached) AS accounts,
    count(grand_total) AS person_orders, ifnull(sum(grand_total), 0)::DECIMAL(28, 2) AS person_value
FROM chains LEFT JOIN $silver_orders AS placed ON placed.customer_id = reached
GROUP BY chains.customer_id
