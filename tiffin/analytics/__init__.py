"""Business reports on the cleaned orders.

Reports include orders of every status unless noted otherwise. Cities, cuisines, payment methods and statuses keep
their original case in the silver table, so reports upper-case them before grouping. Each report aggregates before
applying window functions, so window partition size is bounded by the date range, not the number of orders per key.
"""
