"""Named prediction queries.

Each takes a session and a directory of input tables. Models are fitted, saved to a new warehouse under
``spark.checkpoint.dir`` and reloaded for scoring. Where ground truth is available, orders on or after the cutoff are
held out from training, and the result includes the actual value alongside the prediction.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.ml import churn, clusters, orders, review
from tiffin.ml.forecast import forecast_demand
from tiffin.plans.fact import build_delivery_fact
from tiffin.plans.silver import clean_history, read_clean_orders
from tiffin.settings import HISTORY_RULES, TRAINING_CUTOFF
from tiffin.sources.inputs import read_input
from tiffin.sources.scratch import materialize, scratch_scope
from tiffin.sources.warehouse import Warehouse

# Four weeks before the order history ends.
LAST_DAY_BEFORE_FORECAST = date(2024, 12, 3)


def delivery_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the delivery failure risk of each holdout order, as of the time it was placed.

    Returns one row per order with a known outcome. Dispatch can use ``risk`` to request a confirmation or assign a
    better rider.
    """
    warehouse = Warehouse(spark)
    input_cols = [
        "delivery_status",
        "delivery_fee",
        "order_total",
        *orders.FAILURE_MODEL.track_records,
    ]
    train_df, test_df = _train_test_split(
        read_clean_orders(spark, data_dir), input_cols, cutoff
    )
    orders.fit_failure_risk(warehouse, train_df)
    scored = orders.with_failure_risk(
        warehouse, test_df.filter(orders.has_known_outcome())
    )
    return scored.select(
        "order_id", orders.was_not_delivered().alias("not_delivered"), "risk"
    )


def rating_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the rating of each holdout order, whether or not it was rated.

    Returns one row per order. A low ``predicted_rating`` on an unrated order indicates a customer who is probably
    dissatisfied but left no feedback.
    """
    warehouse = Warehouse(spark)
    input_cols = ["customer_rating", *orders.RATING_MODEL.track_records]
    train_df, test_df = _train_test_split(
        read_clean_orders(spark, data_dir), input_cols, cutoff
    )
    orders.fit_ratings(warehouse, train_df)
    return orders.with_predicted_rating(warehouse, test_df).select(
        "order_id", "customer_rating", "predicted_rating"
    )


def order_total_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate totals for orders whose total was cleaned to 0 (``imputed``) and for recent orders (``holdout``).

    Imputed rows quantify how much cleaning understates revenue. Holdout rows show how accurate the estimates are
    against actual totals.
    """
    warehouse = Warehouse(spark)
    input_cols = ["order_total", "item_count", *orders.ITEM_PRICE_MODEL.track_records]
    train_df, test_df = _train_test_split(
        read_clean_orders(spark, data_dir), input_cols, cutoff
    )
    orders.fit_totals(warehouse, train_df)
    return orders.with_estimated_total(
        warehouse, test_df.unionByName(train_df.filter("order_total = 0"))
    ).selectExpr(
        "order_id",
        "IF(order_total = 0, 'imputed', 'holdout') AS row_kind",
        "order_total",
        "estimated_total",
    )


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each customer's risk, as of the cutoff, of placing no order in the following quarter.

    Returns one row per customer who had ordered by then. ``churned`` is the actual outcome and is not used to compute
    ``churn_risk``.
    """
    warehouse = Warehouse(spark)
    order_days = materialize(
        read_clean_orders(spark, data_dir).select("customer_id", "order_date")
    )
    churn.fit_churn(warehouse, order_days, cutoff)
    return churn.predict_churn_risk(warehouse, order_days, cutoff)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's behavioural features and assign the customer to one of five clusters.

    Returns one row per customer with orders. Unlike the value segments, the clusters also reflect order timing and
    recency.
    """
    warehouse = Warehouse(spark)
    fact = build_delivery_fact(read_clean_orders(spark, data_dir))
    features = materialize(
        clusters.build_customer_features(fact, HISTORY_RULES.as_of.date())
    )
    if features.isEmpty():
        return features.withColumn("cluster", F.lit(0))
    clusters.fit_clusters(warehouse, features)
    return clusters.assign_clusters(warehouse, features)


def city_demand_forecast(
    spark: SparkSession, data_dir: str, last_known_day: date = LAST_DAY_BEFORE_FORECAST
) -> DataFrame:
    """Forecast each city's daily order count four weeks ahead, for rider capacity planning.

    Returns one row per city and day, including the actual count and a constant four-week mean as the forecast
    baseline.
    """
    return forecast_demand(read_clean_orders(spark, data_dir), last_known_day)


def suspicious_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fraud review queue with an anomaly score and reason for each order.

    Returns one row per order. ``main_reason`` is an unusual price, a burst of orders, repeated use of the same rider,
    unpaid cash orders, or a large order on a new account.
    """
    warehouse = Warehouse(spark)
    customers = read_input(spark, data_dir, "raw_customers")
    with clean_history(spark, data_dir) as cleaned_orders:
        signals = materialize(review.compute_order_signals(cleaned_orders, customers))
    review.fit_anomaly_model(warehouse, signals)
    return review.compute_review_scores(warehouse, signals)


def _train_test_split(
    df: DataFrame, columns: list[str], cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split ``order_id`` and ``columns`` into train (before the cutoff) and test sets, running cleaning only once."""
    materialized = materialize(
        df.select(
            "order_id", *columns, (F.col("order_date") < cutoff).alias("is_history")
        )
    )
    return materialized.filter("is_history"), materialized.filter("NOT is_history")
