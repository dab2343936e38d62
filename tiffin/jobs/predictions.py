"""Train models on the stored orders and publish their output as tables in the ``predictions`` layer.

Training and inference run separately, so a model can be trained monthly and applied daily.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.jobs.stored import StoredTables
from tiffin.ml import churn, clusters, orders, review
from tiffin.ml.forecast import forecast_demand
from tiffin.ml.recommendations import recommend
from tiffin.settings import CleaningRules
from tiffin.sources.scratch import materialize, scratch_scope
from tiffin.sources.warehouse import Warehouse

TRAINERS: dict[str, Callable[[StoredTables], None]] = {
    "failure_risk": lambda tables: orders.fit_failure_risk(
        tables.warehouse, _historical_orders(tables)
    ),
    "ratings": lambda tables: orders.fit_ratings(
        tables.warehouse, _historical_orders(tables)
    ),
    "order_totals": lambda tables: orders.fit_totals(
        tables.warehouse, _historical_orders(tables)
    ),
    "churn": lambda tables: churn.fit_churn(
        tables.warehouse, _historical_orders(tables), tables.today
    ),
    "customer_clusters": lambda tables: clusters.fit_clusters(
        tables.warehouse, materialize(_customer_features(tables))
    ),
    "suspicious_orders": lambda tables: review.fit_anomaly_model(
        tables.warehouse, _order_signals(tables)
    ),
}

# Order-level models, as (scoring function, output column) pairs.
ORDER_PREDICTIONS = {
    "failure_risk": (orders.with_failure_risk, "risk"),
    "ratings": (orders.with_predicted_rating, "predicted_rating"),
    "order_totals": (orders.with_estimated_total, "estimated_total"),
}

# Predictions that use the full order history. Forecasts and recommendations are fitted on each run, so have no trainer.
OTHER_PREDICTIONS: dict[str, Callable[[StoredTables], DataFrame]] = {
    "churn": lambda tables: churn.predict_churn_risk(
        tables.warehouse, _historical_orders(tables), tables.today
    ).drop("churned"),
    "customer_clusters": lambda tables: clusters.assign_clusters(
        tables.warehouse, _customer_features(tables)
    ),
    "suspicious_orders": lambda tables: review.compute_review_scores(
        tables.warehouse, _order_signals(tables)
    ),
    "demand": lambda tables: forecast_demand(
        tables.orders, tables.today - timedelta(days=1)
    ).drop("actual_orders"),
    "recommendations": lambda tables: recommend(_historical_orders(tables)),
}
PREDICTIONS = (*ORDER_PREDICTIONS, *OTHER_PREDICTIONS)


def train(warehouse: Warehouse, rules: CleaningRules, name: str) -> None:
    """Fit the named model and make it the active version for inference."""
    with scratch_scope():
        TRAINERS[name](StoredTables(warehouse, rules))


def predict(
    warehouse: Warehouse, rules: CleaningRules, name: str, since: date | None = None
) -> DataFrame:
    """Overwrite and return ``predictions.<name>``. Order-level models score only orders on or after ``since``."""
    tables = StoredTables(warehouse, rules)
    with scratch_scope():
        if name in ORDER_PREDICTIONS:
            score_orders, output_column = ORDER_PREDICTIONS[name]
            recent_orders = (
                tables.orders.filter(F.col("order_date") >= since)
                if since
                else tables.orders
            )
            predictions = score_orders(warehouse, recent_orders).select(
                "order_id", output_column
            )
        else:
            predictions = OTHER_PREDICTIONS[name](tables)
        return warehouse.table("predictions", name).replace(
            predictions, as_of=rules.as_of.isoformat()
        )


def _historical_orders(tables: StoredTables) -> DataFrame:
    """Return the orders placed before the run date."""
    return tables.orders.filter(F.col("order_date") < tables.today)


def _customer_features(tables: StoredTables) -> DataFrame:
    return clusters.build_customer_features(tables.fact, tables.today)


def _order_signals(tables: StoredTables) -> DataFrame:
    return review.compute_order_signals(tables.orders, tables.master("customer"))
