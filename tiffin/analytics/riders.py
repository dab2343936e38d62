"""Rider analytics: performance, earnings, tier history and workload."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import labels
from tiffin.functions.cleaning import trim_to_null
from tiffin.functions.dates import hour_start, week_start
from tiffin.functions.measures import (
    exact_mean,
    money_sum,
    zero_if_null,
    percentage,
    safe_divide,
    status_count,
)
from tiffin.schemas import MEAN_RATING, MONEY_TOTAL
from tiffin.settings import DELIVERED, FAILED


def vehicle_outcomes(fact: DataFrame, riders: DataFrame) -> DataFrame:
    """Aggregate delivery outcomes, ratings and fees by vehicle type and time of day.

    Riders with multiple vehicles use the first alphabetically, and those with none use ``UNKNOWN``. Orders are
    pre-aggregated by rider to avoid skew in the join.
    """
    vehicles = riders.groupBy("rider_id").agg(
        F.min(F.upper(trim_to_null("vehicle"))).alias("vehicle")
    )
    rider_totals = fact.groupBy("rider_id", "time_of_day_segment").agg(
        F.count("*").alias("orders"),
        F.count_if("is_delivered").alias("delivered"),
        F.count_if("is_failed").alias("failed"),
        F.sum("delivery_fee").alias("fees"),
        F.sum("customer_rating").alias("rating_sum"),
        F.count("customer_rating").alias("ratings"),
    )
    return (
        rider_totals.join(vehicles, "rider_id", "left")
        .fillna({"vehicle": "UNKNOWN"})
        .groupBy("vehicle", "time_of_day_segment")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("rider_id").alias("riders"),
            F.sum("delivered").alias("delivered_orders"),
            F.sum("failed").alias("failed_orders"),
            money_sum("fees").alias("fees"),
            percentage(F.sum("delivered"), F.sum("orders")).alias("success_rate_pct"),
            exact_mean(F.sum("rating_sum"), F.sum("ratings"), MEAN_RATING).alias(
                "avg_rating"
            ),
        )
    )


def weekly_earnings(orders: DataFrame) -> DataFrame:
    """Compute earnings per rider and active week, including fees for cancelled and failed orders."""
    rider_window = Window.partitionBy("rider_id").orderBy("week_start")
    return (
        orders.dropna(subset="rider_id")
        .groupBy("rider_id", week_start("order_date").alias("week_start"))
        .agg(
            F.count("*").alias("deliveries"),
            # Count distinct days with a weekday bitmask to avoid the extra shuffle of count(DISTINCT).
            F.expr("bit_count(bit_or(shiftleft(1, weekday(order_date))))").alias(
                "active_days"
            ),
            money_sum("delivery_fee").alias("fees_earned"),
            money_sum(
                F.when(labels.has_status(DELIVERED), F.col("delivery_fee"))
            ).alias("delivered_fees"),
        )
        .withColumn(
            "fees_to_date", F.sum("fees_earned").over(rider_window).cast(MONEY_TOTAL)
        )
    )


def tier_history(orders: DataFrame) -> DataFrame:
    """Return each rider's tier at the end of each active month and the direction of any change."""
    rider_window = Window.partitionBy("rider_id").orderBy("order_month")
    rating_to_date = exact_mean(
        F.sum("rating_sum").over(rider_window),
        F.sum("ratings").over(rider_window),
        MEAN_RATING,
    )
    tier_order = F.lit(list(labels.RIDER_TIERS))
    tier_change = F.array_position(tier_order, F.col("rider_tier")) - F.array_position(
        tier_order, F.col("previous_tier")
    )
    return (
        orders.dropna(subset="rider_id")
        .groupBy("rider_id", "order_month")
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("customer_rating").alias("rating_sum"),
            F.count("customer_rating").alias("ratings"),
        )
        .select(
            "rider_id",
            "order_month",
            F.sum("deliveries").over(rider_window).alias("deliveries_to_date"),
            rating_to_date.alias("rating_to_date"),
        )
        .withColumn(
            "rider_tier",
            labels.rider_tier(F.col("deliveries_to_date"), F.col("rating_to_date")),
        )
        .withColumn(
            "previous_tier",
            F.lag("rider_tier", default=labels.RIDER_TIERS[0]).over(rider_window),
        )
        .withColumn(
            "movement",
            F.when(tier_change > 0, "up")
            .when(tier_change < 0, "down")
            .otherwise("same"),
        )
    )


def hourly_load(orders: DataFrame) -> DataFrame:
    """Compare order volume with the number of active riders per city and hour."""
    rider_totals = orders.groupBy(
        F.upper("city").alias("city"),
        hour_start(F.col("order_datetime")).alias("hour_start"),
        "rider_id",
    ).agg(F.count("*").alias("taken"), status_count(FAILED).alias("failed"))
    assigned_orders = F.when(F.isnotnull("rider_id"), F.col("taken"))
    return rider_totals.groupBy("city", "hour_start").agg(
        F.sum("taken").alias("orders"),
        (F.sum("taken") - zero_if_null(F.sum(assigned_orders))).alias(
            "unassigned_orders"
        ),
        F.sum("failed").alias("failed_orders"),
        F.count("rider_id").alias("active_riders"),
        safe_divide(F.sum(assigned_orders), F.count("rider_id")).alias(
            "orders_per_rider"
        ),
        F.max(assigned_orders).alias("busiest_rider_orders"),
    )
