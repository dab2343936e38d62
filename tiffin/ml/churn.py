"""Churn prediction: identifies customers who will place no orders in the next quarter."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.ml.regression import Regression
from tiffin.sources.warehouse import Warehouse

HORIZON_DAYS = 92

# Use rates and decayed counts rather than lifetime counts, so that features don't drift as the history grows.
CHURN_MODEL = Regression(
    name="churn",
    family="binomial",
    prior_labels=(0.0, 1.0),
    numbers=(
        "ln(past_orders / (tenure_days + 30))",
        "log1p(recency_days)",
        "log1p(orders_of_late)",
        "log1p(orders_of_season)",
        "log1p(recency_days * past_orders / (tenure_days - recency_days + 30))",
    ),
)


def build_customer_snapshot(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Build point-in-time features and the ``churned`` label for each customer with an order before ``as_of_date``."""
    return (
        orders.dropna(subset="customer_id")
        .withColumn("age", F.datediff(F.lit(as_of_date), "order_date"))
        .withColumn("past_age", F.expr("IF(age > 0, age, NULL)"))
        .groupBy("customer_id")
        .agg(
            F.count("past_age").alias("past_orders"),
            F.min("past_age").alias("recency_days"),
            F.max("past_age").alias("tenure_days"),
            F.expr("sum(exp(-past_age / 30))").alias("orders_of_late"),
            F.expr("sum(exp(-past_age / 90))").alias("orders_of_season"),
            F.every(~F.col("age").between(1 - HORIZON_DAYS, 0)).alias("churned"),
        )
        .filter("past_orders > 0")
    )


def fit_churn(warehouse: Warehouse, orders: DataFrame, as_of_date: date) -> None:
    """Fit the churn model on a snapshot from one horizon earlier. Orders on or after ``as_of_date`` are not used."""
    CHURN_MODEL.fit(
        warehouse,
        build_customer_snapshot(orders, as_of_date - timedelta(days=HORIZON_DAYS)),
        F.col("churned"),
    )


def predict_churn_risk(
    warehouse: Warehouse, orders: DataFrame, as_of_date: date
) -> DataFrame:
    """Predict each existing customer's churn risk over the horizon, with the outcome observed so far in ``orders``."""
    return CHURN_MODEL.predict(
        warehouse, build_customer_snapshot(orders, as_of_date)
    ).selectExpr(
        "customer_id",
        "past_orders",
        "recency_days",
        "churned",
        "prediction AS churn_risk",
    )
