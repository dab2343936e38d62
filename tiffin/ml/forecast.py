"""Daily order forecasts per city, for rider capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.dates import month_start
from tiffin.functions.measures import zero_if_null, safe_divide
from tiffin.operators.calendar import fill_missing_days
from tiffin.sources.scratch import materialize

BASELINE_DAYS = 28
LEVEL_DAYS = 56


def forecast_demand(
    orders: DataFrame, cutoff_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily orders per city after ``cutoff_date``, with a flat baseline and any actuals found in ``orders``.

    The forecast is the city's recent level times a weekday factor and a day-of-month factor, which captures paydays.
    The factors are medians over all cities combined, so an outage or spike in one city doesn't distort the seasonality.
    After the initial aggregation, all steps operate on one row per city and day.
    """
    daily_orders = materialize(
        orders.groupBy(F.upper("city").alias("city"), "order_date").agg(
            F.count("*").alias("orders")
        )
    )
    day = F.col("order_date")
    end_date = F.lit(cutoff_date + timedelta(days=horizon_days))
    date_range = daily_orders.agg(
        F.sequence(F.least(F.min(day), end_date), end_date)
    ).scalar()
    observed_orders = F.when(day <= cutoff_date, F.col("orders"))
    city_window = Window.partitionBy("city")

    def trailing_sum(value: Column, lookback_days: int) -> Column:
        is_recent = day.between(
            cutoff_date - timedelta(days=lookback_days - 1), cutoff_date
        )
        return F.sum(F.when(is_recent, value)).over(city_window)

    seasonality = F.col("weekday_factor") * F.col("monthday_factor")
    level = safe_divide(
        trailing_sum(observed_orders, LEVEL_DAYS), trailing_sum(seasonality, LEVEL_DAYS)
    )
    return (
        fill_missing_days(daily_orders, ["city"], date_range)
        .withColumn("all_cities", F.sum(observed_orders).over(Window.partitionBy(day)))
        .withColumn(
            "swing",
            safe_divide(
                F.col("all_cities"),
                F.avg("all_cities").over(Window.partitionBy(month_start(day))),
            ),
        )
        .withColumn("weekday_factor", _shrunk_median(F.col("swing"), F.weekday(day)))
        .withColumn(
            "monthday_factor",
            _shrunk_median(
                safe_divide(F.col("swing"), F.col("weekday_factor")), F.dayofmonth(day)
            ),
        )
        .select(
            "city",
            day,
            F.col("orders").alias("actual_orders"),
            (trailing_sum(observed_orders, BASELINE_DAYS) / BASELINE_DAYS).alias(
                "baseline_orders"
            ),
            zero_if_null(level * seasonality).alias("forecast_orders"),
            F.sum(observed_orders).over(city_window).alias("known_orders"),
        )
        .filter((day > cutoff_date) & (F.col("known_orders") > 0))
        .drop("known_orders")
    )


def _shrunk_median(factor: Column, partition_key: Column) -> Column:
    """Return the median factor per ``partition_key``, shrunk towards 1 when few days have been observed."""
    window = Window.partitionBy(partition_key)
    num_days = F.size(
        F.collect_set(F.when(factor.isNotNull(), F.col("order_date"))).over(window)
    )
    return 1 + zero_if_null(F.median(factor).over(window) - 1) * num_days / (
        num_days + 1
    )
