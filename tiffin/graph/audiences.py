"""Customer overlap between restaurants."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import safe_divide
from tiffin.operators.joins import look_up
from tiffin.operators.neighbours import find_nearest_groups
from tiffin.operators.overlap import OverlapThreshold, find_overlapping_groups
from tiffin.sources.scratch import materialize


def top_co_ordered_restaurants(
    orders: DataFrame, top_n: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return each restaurant's ``top_n`` neighbours by shared customer count, with confidence and lift."""
    customer_restaurants = _distinct_customer_restaurant_pairs(orders)
    neighbours = materialize(
        find_nearest_groups(customer_restaurants, top_n, min_shared)
    )
    customer_counts = materialize(customer_restaurants.groupBy("restaurant_id").count())
    lookups = {
        "group": customer_counts.toDF("group", "audience"),
        "other": customer_counts.toDF("other", "other_audience"),
    }
    confidence = safe_divide(F.col("shared_customers"), F.col("audience"))
    total_customers = customer_restaurants.agg(F.count_distinct("customer_id")).scalar()
    return look_up(neighbours, lookups).select(
        F.col("group").alias("restaurant_id"),
        F.col("rank").alias("neighbour_rank"),
        F.col("other").alias("other_restaurant_id"),
        F.col("shared").alias("shared_customers"),
        confidence.alias("confidence"),
        safe_divide(confidence * total_customers, F.col("other_audience")).alias(
            "lift"
        ),
    )


def find_competitors(
    orders: DataFrame, min_similarity: float = 0.3, min_customers: int = 5
) -> DataFrame:
    """Find all restaurant pairs whose customer sets have a Jaccard similarity of at least ``min_similarity``."""
    threshold = OverlapThreshold(
        similarity=Fraction(str(min_similarity)), group_size=min_customers
    )
    return find_overlapping_groups(
        _distinct_customer_restaurant_pairs(orders), threshold
    ).select(
        F.col("a").alias("restaurant_id_a"),
        F.col("b").alias("restaurant_id_b"),
        F.col("shared").alias("shared_customers"),
        safe_divide(F.col("shared"), F.expr("size_a + size_b - shared")).alias(
            "similarity"
        ),
    )


def _distinct_customer_restaurant_pairs(orders: DataFrame) -> DataFrame:
    return materialize(
        orders.select("customer_id", "restaurant_id").dropna().distinct()
    )
