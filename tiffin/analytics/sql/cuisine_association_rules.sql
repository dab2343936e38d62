WITH RECURSIVE tastes AS (
    SELECT DISTINCT customer_id, upper(cuisine_type) AS cuisine
    FROM $silver_orders
    WHERE customer_id IS NOT NULL AND cuisine_type != ''
),
subsets AS (
    SELECT customer_id, [cuisine] AS cuisines FROM tastes
    UNION ALL
    SELECT customer_id, list_append(cuisines, cuisine)
    FROM subsets JOIN tastes USING (customer_id)
    WHERE cuisine > cuisines[-1]
),
counted AS (
    SELECT cuisines, count(*) AS customers, (SELECT count(DISTINCT customer_id) FROM tastes) AS baskets
    FROM subsets
    GROUP BY cuisines
)
SELECT
    array_to_string(given.cuisines, '|') AS antecedent, consequent, whole.customers,
    whole.customers / whole.baskets AS support,
    whole.customers / given.customers AS confidence,
    confidence / (implied.customers / whole.baskets) AS lift
FROM (SELECT *, unnest(cuisines) AS consequent FROM counted WHERE customers * 50 >= baskets) AS whole
JOIN counted AS given ON given.cuisines = list_filter(whole.cuisines, lambda cuisine: cuisine != consequent)
JOIN counted AS implied ON implied.cuisines = [consequent]
WHERE whole.customers * 2 >= given.customers
