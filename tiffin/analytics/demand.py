"""Demand reports: order volume and value by time and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import labels
from tiffin.functions.dates import month_start
from tiffin.functions.measures import (
    exact_mean,
    mean_rating,
    money_sum,
    percentage,
    safe_divide,
)
from tiffin.operators.calendar import date_range_subquery, fill_missing_days
from tiffin.operators.ranking import percentile, value_distribution
from tiffin.operators.rows import union_by_name
from tiffin.schemas import MONEY, MONEY_TOTAL
from tiffin.settings import DELIVERED
from tiffin.sources.scratch import materialize


def summarize_peak_hours(fact_df: DataFrame) -> DataFrame:
    """Aggregate order volume, value and outcomes by time of day, separately for weekdays and weekends."""
    order_count = F.count("*")
    segments_df = materialize(
        fact_df.groupBy("time_of_day_segment", "is_weekend").agg(
            order_count.alias("orders"),
            money_sum("grand_total").alias("revenue"),
            exact_mean(F.sum("grand_total"), order_count, MONEY).alias(
                "avg_order_value"
            ),
            F.count_if("is_delivered").alias("delivered_orders"),
            F.count_if("is_cancelled").alias("cancelled_orders"),
            F.count_if("is_failed").alias("failed_orders"),
            F.count_if("is_high_value_order").alias("high_value_orders"),
            percentage(F.count_if("is_delivered"), order_count).alias(
                "success_rate_pct"
            ),
            mean_rating().alias("avg_rating"),
        )
    )
    order_share = safe_divide(
        F.col("orders"), segments_df.agg(F.sum("orders")).scalar()
    ).alias("order_share")
    return segments_df.select(
        *segments_df.columns[:3], order_share, *segments_df.columns[3:]
    )


def daily_city_totals(orders_df: DataFrame) -> DataFrame:
    """Return ``orders`` and ``revenue`` per city and day, filling missing days across the overall order date range."""
    daily_df = materialize(
        orders_df.groupBy(F.upper("city").alias("city"), "order_date").agg(
            F.count("*").alias("orders"), money_sum("grand_total").alias("revenue")
        )
    )
    return fill_missing_days(daily_df, ["city"], date_range_subquery(daily_df))


def city_trends(orders_df: DataFrame) -> DataFrame:
    """Return a gap-filled daily series per city with rolling 7-day, month-to-date and week-over-week revenue."""
    city_window = Window.partitionBy("city").orderBy("order_date")
    city_month_window = Window.partitionBy("city", month_start("order_date")).orderBy(
        "order_date"
    )
    revenue_week_ago = F.lag("revenue", 7).over(city_window)
    return daily_city_totals(orders_df).withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(city_window.rowsBetween(-6, 0))
            .cast(MONEY_TOTAL),
            "revenue_month_to_date": F.sum("revenue")
            .over(city_month_window)
            .cast(MONEY_TOTAL),
            "revenue_week_ago": revenue_week_ago,
            "week_over_week": safe_divide(F.col("revenue"), revenue_week_ago),
        }
    )


def revenue_subtotals(orders_df: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, fees and exact distinct customers by month, city and cuisine, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for city and 1 for cuisine. It
    distinguishes a subtotal from the group of orders with a null cuisine.

    A plain ``cube`` with a distinct count would shuffle every order eight times. Instead, sums are rolled up from the
    finest grain, and the distinct count repartitions by customer first, so rows are expanded to the eight grouping sets
    and deduplicated within a task. Each customer has at most one row per finest-grain group, regardless of order count.
    """
    dimension_cols = ["order_month", "city", "cuisine_type"]
    amount_cols = ["revenue", "fees", "delivered_revenue"]
    per_customer_df = materialize(
        orders_df.withColumns(
            {"city": F.upper("city"), "cuisine_type": F.upper("cuisine_type")}
        )
        .groupBy("customer_id", *dimension_cols)
        .agg(
            F.count("*").alias("orders"),
            F.sum("grand_total").alias("revenue"),
            F.sum("delivery_fee").alias("fees"),
            F.sum(F.when(labels.has_status(DELIVERED), F.col("grand_total"))).alias(
                "delivered_revenue"
            ),
        )
    )
    sum_exprs = [
        F.sum("orders").alias("orders"),
        *(money_sum(name).alias(name) for name in amount_cols),
    ]
    totals_df = _expand_grouping_sets(
        per_customer_df.groupBy(*dimension_cols).agg(*sum_exprs), dimension_cols
    )
    customers_df = _expand_grouping_sets(
        per_customer_df.select("customer_id", *dimension_cols).repartition(
            "customer_id"
        ),
        dimension_cols,
    ).distinct()
    return (
        union_by_name(
            [
                totals_df,
                customers_df.groupBy("rollup_level", *dimension_cols).agg(
                    F.count("customer_id").alias("customers")
                ),
            ]
        )
        .groupBy("rollup_level", *dimension_cols)
        .agg(*sum_exprs, F.sum("customers").alias("unique_customers"))
    )


def _expand_grouping_sets(df: DataFrame, dimension_cols: Sequence[str]) -> DataFrame:
    expanded_df = df.withColumn(
        "rollup_level", F.explode(F.lit(list(range(2 ** len(dimension_cols)))))
    )
    masked_cols = {
        name: F.expr(f"IF(bit_get(rollup_level, {bit}) = 0, {name}, NULL)")
        for bit, name in enumerate(dimension_cols[::-1])
    }
    return expanded_df.withColumns(masked_cols)


def order_total_percentiles(
    orders_df: DataFrame, percents: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute exact ``order_total`` percentiles and the share of high-value orders per city and cuisine."""
    group_cols = ["city", "cuisine_type"]
    distribution_df = value_distribution(
        orders_df.withColumns({name: F.upper(name) for name in group_cols}),
        group_cols,
        "order_total",
    )
    high_value_weight = F.when(
        labels.is_high_value(F.col("order_total")), F.col("weight")
    ).otherwise(0)
    return distribution_df.groupBy(*group_cols).agg(
        F.sum("weight").alias("orders"),
        *(
            percentile("order_total", percent).alias(f"p{percent}")
            for percent in percents
        ),
        safe_divide(F.sum(high_value_weight), F.sum("weight")).alias(
            "high_value_share"
        ),
    )
