"""Pipeline monitoring: daily volume anomalies and late-arriving records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.analytics.demand import daily_city_totals
from tiffin.functions.dates import seconds_between
from tiffin.operators.ranking import percentile, value_distribution

_HOUR_SECONDS = 3600
_DAY_SECONDS = 86400


def detect_volume_anomalies(
    orders: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Classify each city's daily order count as ``high``, ``low`` or ``normal`` against the prior ``baseline_days``.

    A large deviation suggests an outage or a duplicate load. Days without a full baseline are excluded.
    """
    baseline_window = (
        Window.partitionBy("city").orderBy("order_date").rowsBetween(-baseline_days, -1)
    )
    order_count = F.col("orders").cast("decimal(14,0)")
    total = F.col("total")
    sum_squares = F.col("squares")
    days = baseline_days
    # Both sides of |orders - mean| > z_threshold * sd are squared and scaled to integers, so ties are exact.
    scaled_deviation = order_count * days - total
    scaled_variance = sum_squares * days - total * total
    is_anomaly = scaled_deviation * scaled_deviation * (days - 1) > scaled_variance * (
        z_threshold**2 * days
    )
    return (
        daily_city_totals(orders)
        .withColumns(
            {
                "known_days": F.count("*").over(baseline_window),
                "total": F.sum(order_count).over(baseline_window),
                "squares": F.sum(order_count * order_count).over(baseline_window),
            }
        )
        .filter(F.col("known_days") == days)
        .select(
            "city",
            "order_date",
            "orders",
            (total.cast("double") / days).alias("baseline_mean"),
            F.sqrt(scaled_variance.cast("double") / (days * (days - 1))).alias(
                "baseline_sd"
            ),
            F.when(~is_anomaly, "normal")
            .when(scaled_deviation > 0, "high")
            .otherwise("low")
            .alias("verdict"),
        )
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Compute order-to-arrival delay statistics per arrival date, showing how long to allow for late data."""
    delay_seconds = F.floor(
        seconds_between(F.col("order_datetime"), F.col("arrived_at"))
    ).cast("bigint")
    arrival_date = F.col("arrived_at").cast("date").alias("arrival_date")
    delay = F.col("delay")
    records = feed.groupBy(
        "record_id", arrival_date, delay_seconds.alias("delay")
    ).count()
    counts = {
        "records": F.count("*"),
        "redeliveries": F.sum(F.col("count") - 1),
        "undated": F.count_if(delay.isNull()),
        "early": F.count_if(delay < 0),
        "late_over_hour": F.count_if(delay > _HOUR_SECONDS),
        "late_over_day": F.count_if(delay > _DAY_SECONDS),
    }
    delay_distribution = value_distribution(
        records.withColumn("wait", F.when(delay >= 0, delay)),
        ["arrival_date"],
        "wait",
        *(count.alias(name) for name, count in counts.items()),
    )
    return delay_distribution.groupBy("arrival_date").agg(
        *(F.sum(name).alias(name) for name in counts),
        percentile("wait", 50).alias("median_delay_s"),
        percentile("wait", 95).alias("p95_delay_s"),
        F.max("wait").alias("max_delay_s"),
    )
