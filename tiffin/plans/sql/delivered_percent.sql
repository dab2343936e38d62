-- An aggregate: the percentage of orders that were delivered, rounded half up.
(count(*) FILTER (delivery_status = 'Delivered') * 20000 + count(*)) // (2 * count(*)) * 0.01
