"""Behavioural customer segmentation with k-means."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import DINNER_RUSH, LUNCH_RUSH
from tiffin.functions.measures import safe_divide
from tiffin.ml.store import ModelStore
from tiffin.sources.warehouse import Warehouse

_MODEL_NAME = "customer_clusters"


def build_customer_features(fact_orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's order count, average order value, recency, and shares of lunch and dinner orders."""
    order_count = F.count("*")
    segment = F.col("time_of_day_segment")
    return (
        fact_orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            order_count.alias("total_orders"),
            safe_divide(F.sum("grand_total"), order_count).alias("mean_value"),
            F.datediff(F.lit(as_of_date), F.max("order_date")).alias("recency_days"),
            safe_divide(F.count_if(segment == LUNCH_RUSH), order_count).alias(
                "lunch_share"
            ),
            safe_divide(F.count_if(segment == DINNER_RUSH), order_count).alias(
                "dinner_share"
            ),
        )
    )


def fit_clusters(
    warehouse: Warehouse, features: DataFrame, num_clusters: int = 5, seed: int = 42
) -> None:
    """Fit and publish a standard scaling and k-means pipeline. ``features`` must contain at least one customer."""
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    kmeans = KMeans(k=num_clusters, seed=seed, tol=0.02, predictionCol="cluster")
    store = ModelStore(warehouse, _MODEL_NAME)
    path = store.new_path()
    Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(features)).save(path)
    store.publish(path=path)


def assign_clusters(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid in the published model."""
    model = PipelineModel.load(ModelStore(warehouse, _MODEL_NAME).current()["path"])
    return model.transform(_with_feature_vector(features)).select(
        *features.columns, "cluster"
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    feature_array = F.expr(
        "array(ln(total_orders), log1p(mean_value), recency_days, lunch_share, dinner_share)"
    )
    return features.withColumn("point", array_to_vector(feature_array))
