-- An aggregate: the mean rating, rounded half up in whole numbers because avg would give a double.
((sum(customer_rating) * 200)::HUGEINT + count(customer_rating)) // nullif(2 * count(customer_rating), 0) * 0.01
