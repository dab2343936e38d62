"""Order-level models: delivery failure risk, rating prediction, and imputation of missing totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import MAX_RATING, MIN_RATING
from tiffin.ml.regression import Regression
from tiffin.settings import DELIVERED, STATUSES
from tiffin.sources.warehouse import Warehouse

# The delivery fee is a proxy for distance, except when it is waived.
FAILURE_MODEL = Regression(
    name="delivery_failure",
    family="binomial",
    prior_labels=(0.0, 1.0),
    numbers=("sqrt(delivery_fee)", "int(delivery_fee = 0)", "log1p(order_total)"),
    track_records={
        "payment_method": 50,
        "order_hour": 200,
        "customer_id": 15,
        "rider_id": 80,
        "restaurant_id": 80,
    },
)
RATING_MODEL = Regression(
    name="rating",
    family="gaussian",
    prior_labels=(3.0, 5.0),
    track_records={
        "delivery_status": 5,
        "customer_id": 6,
        "rider_id": 4,
        "restaurant_id": 4,
    },
)
# The label is the log price per item, so that bulk orders scale with item count instead of dominating the fit.
ITEM_PRICE_MODEL = Regression(
    name="item_price",
    family="gaussian",
    prior_labels=(4.0, 6.0),
    track_records={"cuisine_type": 5, "restaurant_id": 1},
)


def has_known_outcome() -> Column:
    """Return whether an order has one of the four valid delivery statuses."""
    return F.col("delivery_status").isin(*STATUSES)


def was_not_delivered() -> Column:
    """Return whether an order was not delivered, which is the failure model's label."""
    return F.col("delivery_status") != DELIVERED


def fit_failure_risk(warehouse: Warehouse, history: DataFrame) -> None:
    """Fit the delivery failure model on historical orders with a known outcome."""
    FAILURE_MODEL.fit(
        warehouse, history.filter(has_known_outcome()), was_not_delivered()
    )


def with_failure_risk(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of delivery failure, using only features available when an order is placed."""
    return FAILURE_MODEL.predict(warehouse, orders).withColumnRenamed(
        "prediction", "risk"
    )


def fit_ratings(warehouse: Warehouse, history: DataFrame) -> None:
    """Fit the rating model on historical orders that have a rating."""
    RATING_MODEL.fit(
        warehouse, history.dropna(subset="customer_rating"), F.col("customer_rating")
    )


def with_predicted_rating(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Add ``predicted_rating``, used to identify dissatisfied customers who did not leave a rating."""
    clamped_rating = F.least(
        F.greatest("prediction", F.lit(MIN_RATING)), F.lit(MAX_RATING)
    )
    return (
        RATING_MODEL.predict(warehouse, orders)
        .withColumn("predicted_rating", clamped_rating)
        .drop("prediction")
    )


def fit_totals(warehouse: Warehouse, history: DataFrame) -> None:
    """Fit the item price model on historical orders with a positive total."""
    ITEM_PRICE_MODEL.fit(
        warehouse,
        history.filter("order_total > 0"),
        F.expr("ln(double(order_total) / item_count)"),
    )


def with_estimated_total(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Add ``estimated_total``, based only on the item count, restaurant and cuisine."""
    estimate = F.exp("prediction") * F.col("item_count")
    return (
        ITEM_PRICE_MODEL.predict(warehouse, orders)
        .withColumn("estimated_total", estimate)
        .drop("prediction")
    )
