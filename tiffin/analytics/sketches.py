"""Approximate distinct counts and quantiles from mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.rows import explode_records
from tiffin.plans.summaries import unpivot_by_role

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%. Nearly exact at low cardinality.
LOG2_REGISTERS = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_reach(orders: DataFrame) -> DataFrame:
    """Compute exact order counts and approximate distinct customers for each rider and restaurant in one shuffle."""
    return (
        unpivot_by_role(orders, ["rider", "restaurant"], "customer_id")
        .groupBy("role", "id")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_estimate(_customer_sketch()).alias("unique_customers"),
        )
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Count orders and build a customer HLL sketch per city and day, excluding orders with a null customer ID."""
    return (
        orders.dropna(subset="customer_id")
        .groupBy(F.upper("city").alias("city"), "order_date")
        .agg(F.count("*").alias("orders"), _customer_sketch().alias("customers"))
    )


def roll_up_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into order counts and approximate distinct customers per day, week, month and year.

    Each period has one row per city and an ``ALL`` row across cities.
    """
    day = F.col("order_date")
    period_starts = {
        "day": day,
        **{grain: F.trunc(day, grain) for grain in ("week", "month", "year")},
    }
    periods = explode_records(
        {"grain": grain, "period_start": start}
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("*", periods)
        .withColumn("city", F.explode(F.array("city", F.lit("ALL"))))
        .groupBy("grain", "period_start", "city")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
    )


def estimate_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of ``grand_total`` per month and time of day."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "grand_total", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return fact.groupBy("order_month", "time_of_day_segment").agg(
        F.count("*").alias("orders"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ),
    )


def _customer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", LOG2_REGISTERS)
