"""Named graph queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.graph import audiences, identity, ratings, zones
from tiffin.plans.silver import clean_stored_orders, read_clean_orders
from tiffin.settings import HISTORY_RULES
from tiffin.sources.inputs import read_input


def restaurant_co_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's top five neighbours by number of shared customers.

    One row per restaurant and ``neighbour_rank``, limited to neighbours with at least three shared customers. ``lift``
    corrects for a neighbour's overall popularity.
    """
    return audiences.top_co_ordered_restaurants(read_clean_orders(spark, data_dir))


def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of restaurants with overlapping customer bases.

    One row per pair with at least five customers each and an overlap of 30% or more. The similarity search is exact,
    so there are no false negatives.
    """
    return audiences.find_competitors(read_clean_orders(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer accounts to people and compute each person's lifetime value across accounts.

    One row per account, with its ``person_id``. Without identity resolution, someone who opens a new account for every
    voucher looks like many low-value customers.
    """
    return identity.resolve_identities(
        read_input(spark, data_dir, "raw_customers"), read_clean_orders(spark, data_dir)
    )


def adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rider and restaurant ratings, each adjusted for the other's effect.

    One row per ``role`` and id. A single rating covers both food and delivery, so an unadjusted mean penalises riders
    who deliver for poorly rated restaurants.
    """
    return ratings.compute_adjusted_ratings(read_clean_orders(spark, data_dir))


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rider and restaurant to an operating zone.

    One row per ``role`` and id. The data has no coordinates, so zones are inferred from the rider-restaurant graph.
    """
    return zones.find_zones(read_clean_orders(spark, data_dir))
