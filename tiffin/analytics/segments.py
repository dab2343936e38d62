"""Customer segmentation: payment mix, segment transitions and recency, frequency and monetary (RFM) scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.labels import customer_segment
from tiffin.functions.measures import money_sum, safe_divide, status_count
from tiffin.operators.ranking import percentile, value_distribution
from tiffin.operators.rows import explode_records, union_by_name
from tiffin.schemas import MONEY_TOTAL
from tiffin.settings import CANCELLED
from tiffin.sources.scratch import materialize

_QUINTILE_BORDERS = (20, 40, 60, 80)


def payment_mix(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, cancellations and revenue by customer segment and payment method.

    Orders with no match in the customer master are assigned to the ``Unmatched`` segment.
    """
    payment_totals = orders.groupBy(
        "customer_id", F.upper("payment_method").alias("payment_method")
    ).agg(
        F.count("*").alias("orders"),
        status_count(CANCELLED).alias("cancelled"),
        F.sum("grand_total").alias("revenue"),
    )
    known_customers = customers.select(
        "customer_id", F.lit(True).alias("is_known")
    ).distinct()
    lifetime_value = F.sum("revenue").over(Window.partitionBy("customer_id"))
    segment = F.when(
        F.col("is_known"), customer_segment(F.col("orders"), lifetime_value)
    ).otherwise("Unmatched")
    return (
        payment_totals.join(known_customers, "customer_id", "left")
        .withColumn("customer_segment", segment)
        .groupBy("customer_segment", "payment_method")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("customers"),
            F.sum("cancelled").alias("cancelled_orders"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn(
            "order_share",
            safe_divide(
                F.col("orders"),
                F.sum("orders").over(Window.partitionBy("customer_segment")),
            ),
        )
    )


def monthly_spend(orders: DataFrame) -> DataFrame:
    """Compute ``revenue`` per customer and order month. Null customer IDs are grouped into one row per month."""
    return orders.groupBy("customer_id", "order_month").agg(
        F.sum("grand_total").alias("revenue")
    )


def segment_transitions(orders: DataFrame) -> DataFrame:
    """Compute monthly customer counts and revenue per segment transition, including unchanged segments.

    A customer's segment carries forward through months without orders. These intervals are aggregated before being
    exploded into months, which avoids creating a row per customer and idle month.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    intervals = materialize(
        monthly_spend(orders)
        .withColumn(
            "to_segment",
            customer_segment(F.lit(1), F.sum("revenue").over(customer_window)),
        )
        .withColumns(
            {
                "from_segment": F.lag("to_segment", default="Inactive").over(
                    customer_window
                ),
                "idle_through": F.add_months(
                    F.lead("order_month").over(customer_window), -1
                ),
            }
        )
        .groupBy("order_month", "idle_through", "from_segment", "to_segment")
        .agg(
            F.count("customer_id").alias("customers"),
            F.expr("sum(revenue) FILTER (WHERE customer_id IS NOT NULL)").alias(
                "revenue"
            ),
        )
    )
    last_month = intervals.agg(F.max("order_month")).scalar()
    idle_months = (
        intervals.withColumn("idle_through", F.coalesce("idle_through", last_month))
        .withColumn(
            "idle_month",
            F.expr("explode(sequence(order_month, idle_through, INTERVAL 1 MONTH))"),
        )
        .filter("idle_month > order_month")
        .selectExpr(
            "idle_month AS order_month",
            "to_segment AS from_segment",
            "to_segment",
            "customers",
        )
    )
    return (
        union_by_name([intervals, idle_months])
        .filter("customers > 0")
        .groupBy("order_month", "from_segment", "to_segment")
        .agg(
            F.sum("customers").alias("customers"), money_sum("revenue").alias("revenue")
        )
    )


def rfm_scores(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Assign RFM scores from 1 to 5, by exact quintile, to each customer with orders. Ties share a score.

    Only the four quintile boundaries of each metric are computed, which avoids sorting or ranking all customers.
    """
    customers = materialize(
        orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("total_orders"),
            money_sum("grand_total").alias("lifetime_value"),
        )
    )
    # Negate recency so that higher is better for every metric.
    score_metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("lifetime_value"),
    }
    metric_values = customers.select(
        explode_records(
            {"score": name, "value": value.cast(MONEY_TOTAL)}
            for name, value in score_metrics.items()
        )
    )
    boundaries = materialize(
        value_distribution(metric_values, ["score"], "value")
        .groupBy("score")
        .agg(
            F.array(
                *(percentile("value", percent) for percent in _QUINTILE_BORDERS)
            ).alias("borders")
        )
    )

    def quintile_score(name: str, value: Column) -> Column:
        metric_boundaries = (
            boundaries.filter(F.col("score") == name).select("borders").scalar()
        )
        return 1 + sum(
            (value > metric_boundaries[index]).cast("int")
            for index in range(len(_QUINTILE_BORDERS))
        )

    return customers.withColumns(
        {name: quintile_score(name, value) for name, value in score_metrics.items()}
    )
