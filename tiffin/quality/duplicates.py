"""Detection of near-duplicates that deduplication by id misses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import trim_to_null
from tiffin.operators.edit_distance import find_pairs_within_two_edits
from tiffin.operators.joins import salted_join
from tiffin.operators.rows import ascending_nulls_last, union_by_name
from tiffin.operators.sequences import with_previous
from tiffin.operators.sizes import materialize_if_large
from tiffin.session import task_count


def find_double_submissions(
    orders: DataFrame, max_gap: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find orders placed at most ``max_gap`` after one with the same customer, restaurant and positive total.

    Each order is compared only with its predecessor, so a large group of matching orders adds no extra cost per row.
    """
    match_keys = ["customer_id", "restaurant_id", "order_total"]
    sort_keys = ["order_datetime", "order_id"]
    candidates = (
        orders.dropna(subset=match_keys)
        .filter("order_total > 0")
        .select(*match_keys, *sort_keys, "grand_total")
    )
    return (
        with_previous(
            materialize_if_large(candidates),
            match_keys,
            ascending_nulls_last(sort_keys),
            F.struct(*sort_keys),
            "previous",
        )
        .filter(
            F.col("order_datetime") - F.col("previous.order_datetime") <= F.lit(max_gap)
        )
        .selectExpr(
            "order_id",
            "order_datetime",
            "customer_id",
            "restaurant_id",
            "grand_total",
            "previous.order_id AS previous_order_id",
            "previous.order_datetime AS previous_datetime",
        )
    )


def find_near_duplicate_restaurants(restaurants: DataFrame) -> DataFrame:
    """Find all id pairs in the same city whose names are within edit distance 2, ignoring case and padding."""
    listings = (
        restaurants.select(
            F.lower(trim_to_null("city")).alias("city"),
            F.lower(trim_to_null("restaurant_name")).alias("name"),
            "restaurant_id",
        )
        .dropna()
        .distinct()
    )
    duplicate_names = listings.groupBy("city", "name").count().filter("count > 1")
    name_pairs = union_by_name(
        [
            find_pairs_within_two_edits(listings, "city", "name"),
            duplicate_names.selectExpr(
                "city", "name AS text_a", "name AS text_b", "0 AS edits"
            ),
        ]
    )
    # Join the ids back after matching names, so that only matching id pairs are generated.
    with_first_id = salted_join(
        listings.toDF("city", "text_a", "one"), name_pairs, ["city", "text_a"], "inner"
    )
    repartitioned = with_first_id.drop("text_a").repartition(
        task_count(restaurants.sparkSession), "one"
    )
    return (
        salted_join(
            repartitioned,
            listings.toDF("city", "text_b", "other"),
            ["city", "text_b"],
            "inner",
        )
        .filter("one < other OR (one > other AND edits > 0)")
        .groupBy(
            F.least("one", "other").alias("restaurant_id_a"),
            F.greatest("one", "other").alias("restaurant_id_b"),
        )
        .agg(F.min("edits").alias("edits"))
    )
