"""Customer retention metrics: cohorts, active customers and reorder rates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.analytics.segments import monthly_spend
from tiffin.functions.measures import (
    to_money_total,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tiffin.operators.calendar import date_range_subquery, fill_missing_days
from tiffin.operators.rows import union_by_name
from tiffin.sources.scratch import materialize


def cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    activity = materialize(
        monthly_spend(orders.dropna(subset="customer_id"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("customers"), money_sum("revenue").alias("revenue"))
    )
    month_spine = (
        activity.filter("order_month = cohort_month")
        .withColumn("last_month", activity.agg(F.max("order_month")).scalar())
        .selectExpr(
            "cohort_month",
            "customers AS cohort_size",
            "posexplode(sequence(cohort_month, last_month, INTERVAL 1 MONTH)) AS (months_since, order_month)",
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return month_spine.join(activity, ["cohort_month", "order_month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        zero_if_null("customers").alias("active_customers"),
        safe_divide(zero_if_null("customers"), F.col("cohort_size")).alias("retention"),
        to_money_total("revenue").alias("revenue"),
        to_money_total(F.sum("revenue").over(cohort_window)).alias(
            "cumulative_revenue"
        ),
    )


def active_customers(
    orders: DataFrame, lookback_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count first-time customers and exact distinct customers in each lookback window, per city and day.

    Each order date starts an activity interval that lasts for the lookback length or until the customer orders again.
    A customer's intervals never overlap, so a running sum of start and end deltas gives the distinct count without
    exploding each order into one row per day.
    """
    customer_window = Window.partitionBy("city", "customer_id").orderBy("order_date")
    days_to_next = F.datediff(F.lead("order_date").over(customer_window), "order_date")
    intervals = materialize(
        orders.dropna(subset="customer_id")
        .select(F.upper("city").alias("city"), "customer_id", "order_date")
        .distinct()
        .withColumns(
            {
                "pause": F.least(days_to_next, F.lit(max(lookback_days))),
                "visit": F.row_number().over(customer_window),
            }
        )
        .groupBy("city", "order_date", "pause")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("visit") == 1).alias("first_time_customers"),
        )
    )
    active_columns = {days: f"active_{days}d" for days in lookback_days}
    starts = intervals.withColumns(
        {name: F.col("customers") for name in active_columns.values()}
    )
    ends = [
        intervals.selectExpr(
            "city",
            f"order_date + least(pause, {days}) AS order_date",
            f"-customers AS {name}",
        )
        for days, name in active_columns.items()
    ]
    measures = ["first_time_customers", *active_columns.values()]
    deltas = (
        union_by_name([starts, *ends])
        .groupBy("city", "order_date")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    city_window = Window.partitionBy("city").orderBy("order_date")
    return fill_missing_days(
        deltas, ["city"], date_range_subquery(intervals)
    ).withColumns(
        {name: F.sum(name).over(city_window) for name in active_columns.values()}
    )


def reorder_rates(
    orders: DataFrame, as_of_date: date, horizon_days: int = 30
) -> DataFrame:
    """Compute reorder rate, median days to reorder and same-restaurant reorders per delivery status and rating band.

    Only reorders within ``horizon_days`` count, and same-day orders are not reorders. Orders are included only if
    their full horizon ends before ``as_of_date``.
    """
    outcome_keys = ["delivery_status", "rating_band"]

    def next_order_day(*keys: str) -> Column:
        return F.min("day").over(
            Window.partitionBy(*keys).orderBy("day").rangeBetween(1, horizon_days)
        )

    has_restaurant_reorder = (
        F.isnotnull("restaurant_id")
        & next_order_day("customer_id", "restaurant_id").isNotNull()
    )
    aggregations = [
        F.sum("orders").alias("orders"),
        F.sum("same_restaurant").alias("same_restaurant"),
    ]
    gap_distribution = (
        orders.dropna(subset="customer_id")
        .groupBy(
            "customer_id",
            "restaurant_id",
            F.unix_date("order_date").alias("day"),
            F.upper("delivery_status").alias("delivery_status"),
            F.floor("customer_rating").cast("int").alias("rating_band"),
        )
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "same_restaurant",
            F.when(has_restaurant_reorder, F.col("orders")).otherwise(0),
        )
        .groupBy("customer_id", "day", *outcome_keys)
        .agg(*aggregations)
        .withColumn("wait", next_order_day("customer_id") - F.col("day"))
        .filter(
            F.col("day") < F.unix_date(F.lit(as_of_date - timedelta(days=horizon_days)))
        )
        .groupBy(*outcome_keys, "wait")
        .agg(*aggregations)
        .withColumn("reordered", F.expr("IF(wait IS NULL, 0, orders)"))
    )
    outcome_window = Window.partitionBy(*outcome_keys)
    reaches_median = F.sum("reordered").over(
        outcome_window.orderBy("wait")
    ) * 2 >= F.sum("reordered").over(outcome_window)
    return (
        gap_distribution.withColumn("past_half", reaches_median)
        .groupBy(*outcome_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("orders", "reordered", "same_restaurant")
            ),
            safe_divide(F.sum("reordered"), F.sum("orders")).alias("reorder_rate"),
            F.expr("min(wait) FILTER (WHERE past_half)").alias("median_days"),
        )
    )
