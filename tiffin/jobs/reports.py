"""Publish reports as tables in the ``reports`` layer. Each matches the output of the query with the same name."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tiffin.analytics import (
    baskets,
    demand,
    restaurants,
    retention,
    riders,
    segments,
    sketches,
)
from tiffin.graph import audiences, identity, influence, ratings, zones
from tiffin.jobs.stored import StoredTables
from tiffin.plans.wide_table import wide_deliveries
from tiffin.quality import cleaning_audit, consistency, duplicates, keys, monitoring
from tiffin.session import map_concurrently
from tiffin.settings import CleaningRules
from tiffin.sources.scratch import scratch_scope
from tiffin.sources.warehouse import Warehouse

REPORTS: dict[str, Callable[[StoredTables], DataFrame]] = {
    # Demand
    "delivery_wide_table": lambda tables: wide_deliveries(
        tables.fact, *tables.dimensions.values()
    ),
    "peak_hour_analysis": lambda tables: demand.summarize_peak_hours(tables.fact),
    "daily_city_trend": lambda tables: demand.city_trends(tables.orders),
    "revenue_cube": lambda tables: demand.revenue_subtotals(tables.orders),
    "order_value_percentiles": lambda tables: demand.order_total_percentiles(
        tables.orders
    ),
    "approx_order_value_quantiles": lambda tables: sketches.estimate_value_quantiles(
        tables.fact
    ),
    # Restaurants
    "top_restaurants_by_city": lambda tables: restaurants.top_restaurants(
        tables.orders, tables.master("restaurant")
    ),
    "restaurant_revenue_concentration": lambda tables: restaurants.revenue_concentration(
        tables.orders
    ),
    "restaurant_co_orders": lambda tables: audiences.top_co_ordered_restaurants(
        tables.orders
    ),
    "similar_restaurants": lambda tables: audiences.find_competitors(tables.orders),
    "restaurant_influence_rank": lambda tables: influence.influence_ranks(
        tables.orders
    ),
    "approx_unique_customers": lambda tables: sketches.estimate_reach(tables.orders),
    # Riders
    "vehicle_performance": lambda tables: riders.vehicle_outcomes(
        tables.fact, tables.master("rider")
    ),
    "rider_weekly_earnings": lambda tables: riders.weekly_earnings(tables.orders),
    "rider_tier_history": lambda tables: riders.tier_history(tables.orders),
    "hourly_rider_load": lambda tables: riders.hourly_load(tables.orders),
    "adjusted_ratings": lambda tables: ratings.compute_adjusted_ratings(tables.orders),
    "delivery_zones": lambda tables: zones.find_zones(tables.orders),
    # Customers
    "segment_payment_mix": lambda tables: segments.payment_mix(
        tables.orders, tables.master("customer")
    ),
    "segment_migration": lambda tables: segments.segment_transitions(tables.orders),
    "customer_rfm": lambda tables: segments.rfm_scores(tables.orders, tables.today),
    "cohort_retention": lambda tables: retention.cohorts(tables.orders),
    "rolling_active_customers": lambda tables: retention.active_customers(
        tables.orders
    ),
    "reorder_after_outcome": lambda tables: retention.reorder_rates(
        tables.orders, tables.today
    ),
    "cuisine_association_rules": lambda tables: baskets.mine_cuisine_association_rules(
        tables.orders
    ),
    "customer_identity_clusters": lambda tables: identity.resolve_identities(
        tables.master("customer"), tables.orders
    ),
    # Data quality
    "order_rule_report": lambda tables: cleaning_audit.count_rule_violations(
        tables.raw_orders, tables.rules
    ),
    "orphan_keys": lambda tables: keys.find_orphan_ids(
        tables.orders, tables.dimensions
    ),
    "order_master_mismatches": lambda tables: consistency.find_master_mismatches(
        tables.orders, tables.master("customer"), tables.master("restaurant")
    ),
    "double_submitted_orders": lambda tables: duplicates.find_double_submissions(
        tables.orders
    ),
    "near_duplicate_restaurants": lambda tables: duplicates.find_near_duplicate_restaurants(
        tables.master("restaurant")
    ),
    "daily_volume_anomalies": lambda tables: monitoring.detect_volume_anomalies(
        tables.orders
    ),
}


def publish_reports(
    warehouse: Warehouse, rules: CleaningRules, names: Iterable[str] = tuple(REPORTS)
) -> None:
    """Overwrite ``reports.<name>`` for each name. A failure is raised only after the other reports are published."""
    tables = StoredTables(warehouse, rules)

    def publish(name: str) -> None:
        with scratch_scope():
            warehouse.table("reports", name).replace(
                REPORTS[name](tables), as_of=rules.as_of.isoformat()
            )

    map_concurrently(warehouse.spark, publish, dict.fromkeys(names))
