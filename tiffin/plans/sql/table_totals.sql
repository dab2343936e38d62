-- Row count and control total of each built table. The including statement defines cleaned_orders and master_rows.
SELECT name, layer, row_count, ifnull(amount, 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'silver_orders', 'silver', count(*), sum(grand_total) FROM cleaned_orders
    UNION ALL SELECT 'fct_delivery', 'gold', count(*), sum(grand_total) FROM $flagged_orders
    UNION ALL SELECT 'dim_customer', 'gold', count(*), sum(lifetime_value) FROM $described_customers
    UNION ALL SELECT 'dim_rider', 'gold', count(*), sum(total_delivery_fees_earned) FROM $described_riders
    UNION ALL SELECT 'dim_restaurant', 'gold', count(*), sum(total_revenue) FROM $described_restaurants
) AS totals (name, layer, row_count, amount)
