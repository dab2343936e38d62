WITH earlier AS $silver_orders, later AS $merge_order_feed
SELECT
    order_month,
    count(*) FILTER (NOT is_later) AS rows_before,
    count(*) FILTER (is_later) AS rows_after,
    sum(if(is_later, 0, grand_total))::DECIMAL(28, 2) AS revenue_before,
    sum(if(is_later, grand_total, 0))::DECIMAL(28, 2) AS revenue_after,
    order_month IN (
        SELECT order_month FROM ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
    ) AS rewritten
FROM (SELECT *, false AS is_later FROM earlier UNION ALL SELECT *, true FROM later)
GROUP BY order_month
