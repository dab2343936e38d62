"""Order metrics used by the dimensions, including metrics for IDs missing from the master data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import summaries
from tiffin.plans.silver import read_clean_orders

_ALL_ROLES = ("customer", "rider", "restaurant")


def assigned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders with a non-null rider ID, which are the input to rider metrics."""
    return read_clean_orders(spark, data_dir).dropna(subset="rider_id")


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer, rider and restaurant."""
    return _aggregate_by_party(spark, data_dir, ["orders"])


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, cancelled and failed orders per party."""
    return _aggregate_by_party(spark, data_dir, ["delivered", "cancelled", "failed"])


def money_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum grand totals and delivery fees per party."""
    return _aggregate_by_party(spark, data_dir, ["revenue", "fees"])


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean grand total per party."""
    return _aggregate_by_party(spark, data_dir, ["mean_value"])


def average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean rating per party."""
    return _aggregate_by_party(spark, data_dir, ["mean_rating"])


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order dates per party."""
    return _aggregate_by_party(spark, data_dir, ["first_date", "last_date"])


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct customer count per rider and restaurant."""
    return _aggregate_by_party(
        spark,
        data_dir,
        ["distinct_customer_id"],
        counted=["customer_id"],
        roles=["rider", "restaurant"],
    )


def get_most_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent city and payment method per party."""
    return _aggregate_by_party(
        spark,
        data_dir,
        ["top_city", "top_payment_method"],
        modes=["city", "payment_method"],
    )


def compute_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all customer dimension metrics, before the join to master data."""
    return summaries.customer_metrics(
        summaries.summarise_by_role(read_clean_orders(spark, data_dir), "customer")
    )


def compute_rider_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all rider dimension metrics, before the join to master data."""
    return summaries.rider_metrics(
        summaries.summarise_by_role(read_clean_orders(spark, data_dir), "rider")
    )


def compute_restaurant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all restaurant dimension metrics, before the join to master data."""
    return summaries.restaurant_metrics(
        summaries.summarise_by_role(read_clean_orders(spark, data_dir), "restaurant")
    )


def _aggregate_by_party(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str],
    modes: Sequence[str] = (),
    counted: Sequence[str] = (),
    roles: Sequence[str] = _ALL_ROLES,
) -> DataFrame:
    orders = read_clean_orders(spark, data_dir)
    unpivoted_df = summaries.unpivot_by_role(
        orders, roles, *summaries.MEASURED_COLUMNS, *modes, *counted
    )
    return summaries.summarise_orders(
        unpivoted_df, ["role", "id"], modes, counted
    ).select("role", "id", *metrics)
