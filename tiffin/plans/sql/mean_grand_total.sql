-- An aggregate: the mean grand total, rounded half up in whole numbers because avg would give a double.
((sum(grand_total) * 200)::HUGEINT + count(grand_total)) // nullif(2 * count(grand_total), 0) * 0.01
