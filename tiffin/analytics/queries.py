"""Named report queries. Each takes a SparkSession and an input directory, and cleans the raw orders first."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.analytics import (
    baskets,
    demand,
    restaurants,
    retention,
    riders,
    segments,
    sketches,
)
from tiffin.plans.fact import build_delivery_fact
from tiffin.plans.silver import clean_history, read_clean_orders
from tiffin.settings import HISTORY_RULES
from tiffin.sources.inputs import read_input
from tiffin.sources.scratch import materialize
from tiffin.sources.warehouse import Warehouse


def peak_hour_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lunch rush, dinner rush and off-peak hours on weekdays and weekends.

    One row per time of day and weekend flag, with order share, revenue, outcomes and rating. Shows whether service
    degrades under load.
    """
    return demand.summarize_peak_hours(
        build_delivery_fact(read_clean_orders(spark, data_dir))
    )


def daily_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of orders and revenue per city.

    One row per city and calendar day, with rolling 7-day, month-to-date and week-ago revenue. Days without orders are
    zero-filled so that they appear on charts.
    """
    return demand.city_trends(read_clean_orders(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and customers by month, city and cuisine, with all subtotals.

    Distinct customer counts are non-additive, so they are precomputed at every level for dashboards. ``rollup_level``
    identifies the grouping set, from 0 for the finest grain to 7 for the grand total.
    """
    with clean_history(spark, data_dir) as orders_df:
        return materialize(demand.revenue_subtotals(orders_df))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of order totals per city and cuisine.

    One row per city and cuisine, with five percentiles and the share of orders above the high-value threshold, for
    evaluating that threshold.
    """
    return demand.order_total_percentiles(read_clean_orders(spark, data_dir))


def top_restaurants_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurants by revenue for each city and month.

    One row per month, city and rank, with the restaurant's market share. Ties are broken by higher order count, then by
    lower id.
    """
    restaurants_df = read_input(spark, data_dir, "raw_restaurants")
    return restaurants.top_restaurants(
        read_clean_orders(spark, data_dir), restaurants_df
    )


def restaurant_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all restaurants by revenue and assign ABC classes to show revenue concentration.

    One row per restaurant, with cumulative revenue. Class A covers the first 80% of revenue and class B the next 15%,
    which helps account managers prioritize.
    """
    return restaurants.revenue_concentration(read_clean_orders(spark, data_dir))


def vehicle_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes, ratings and fees by vehicle type and time of day.

    One row per vehicle and time of day, for deciding which vehicles to recruit. Each order is counted exactly once.
    """
    fact_df = build_delivery_fact(read_clean_orders(spark, data_dir))
    return riders.vehicle_outcomes(fact_df, read_input(spark, data_dir, "raw_riders"))


def rider_weekly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rider's weekly deliveries and fees.

    One row per rider and week worked, with weeks starting on Monday. The final running total equals the fees in the
    rider dimension, so it can be used for payroll reconciliation.
    """
    return riders.weekly_earnings(read_clean_orders(spark, data_dir))


def rider_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's month-end tier, with promotions and demotions.

    One row per rider and month worked, based on all of their orders through that month.
    """
    return riders.tier_history(read_clean_orders(spark, data_dir))


def hourly_rider_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order volume with the number of active riders per city and hour.

    One row per city and clock hour that has orders. The mean and maximum orders per rider show where the service is
    understaffed.
    """
    return riders.hourly_load(read_clean_orders(spark, data_dir))


def segment_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer segment's payment mix and the cancellation rate of each payment method.

    One row per segment and payment method, with its share of the segment's orders.
    """
    return segments.payment_mix(
        read_clean_orders(spark, data_dir), read_input(spark, data_dir, "raw_customers")
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly customer transitions between value segments, including customers whose segment is unchanged.

    One row per month, previous segment and new segment, with customer count and spend. Shows how quickly new customers
    reach higher-value segments.
    """
    return segments.segment_transitions(read_clean_orders(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for every customer with orders.

    One row per customer, with three scores from 1 to 5 (higher is better). High spenders with a low recency score are
    candidates for win-back campaigns.
    """
    return segments.rfm_scores(
        read_clean_orders(spark, data_dir), HISTORY_RULES.as_of.date()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of first-time customers.

    One row per cohort and month offset, including months without orders, so cohorts can be compared at the same age.
    """
    return retention.cohorts(read_clean_orders(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active customer counts per city.

    One row per city and calendar day, including that day's first-time customers to separate acquisition from retention.
    """
    return retention.active_customers(read_clean_orders(spark, data_dir))


def reorder_after_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder rates by order outcome and rating.

    One row per status and integer rating, with how many orders are followed by a reorder within 30 days, how soon, and
    whether from the same restaurant. Helps quantify the cost of a failed delivery.
    """
    return retention.reorder_rates(
        read_clean_orders(spark, data_dir), HISTORY_RULES.as_of.date()
    )


def cuisine_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between the cuisines that customers order.

    One row per rule with at least 2% support across all customers and 50% confidence. Rules with a ``lift`` above 1 are
    candidates for recommendations.
    """
    return baskets.mine_cuisine_association_rules(read_clean_orders(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per rider and per restaurant.

    One row per ``role`` and id. The estimate is typically within 1% and avoids shuffling every (id, customer) pair.
    """
    return sketches.estimate_reach(read_clean_orders(spark, data_dir))


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per city and day, then merge them to estimate distinct customers over longer periods.

    One row per period (day, week, month or year) and city (or ``ALL``). Unlike daily counts, sketches can be merged
    without double-counting customers.
    """
    daily_sketches_df = sketches.daily_customer_sketches(
        read_clean_orders(spark, data_dir)
    )
    return sketches.roll_up_reach(
        Warehouse(spark)
        .table("gold", "daily_customer_sketches")
        .replace(daily_sketches_df)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and time of day.

    One row per month and time of day, with ``p50``, ``p90`` and ``p99`` computed from fixed-size sketches to avoid a
    sort.
    """
    return sketches.estimate_value_quantiles(
        build_delivery_fact(read_clean_orders(spark, data_dir))
    )
