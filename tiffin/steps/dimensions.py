"""Steps that build dimensions from master data and order metrics."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import dimensions
from tiffin.plans.silver import read_clean_orders
from tiffin.sources.inputs import read_input
from tiffin.steps import metrics


def customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master data attributes of the customer dimension."""
    return dimensions.customer_attributes(read_input(spark, data_dir, "raw_customers"))


def rider_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master data attributes of the rider dimension."""
    return dimensions.rider_attributes(read_input(spark, data_dir, "raw_riders"))


def restaurant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master data attributes of the restaurant dimension."""
    return dimensions.restaurant_attributes(
        read_input(spark, data_dir, "raw_restaurants")
    )


def join_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer master rows to their metrics, which are null for customers with no orders."""
    return dimensions.with_metrics(
        customer_attributes(spark, data_dir),
        metrics.compute_customer_metrics(spark, data_dir),
    )


def join_rider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rider master rows to their metrics, which are null for riders with no orders."""
    return dimensions.with_metrics(
        rider_attributes(spark, data_dir),
        metrics.compute_rider_metrics(spark, data_dir),
    )


def join_restaurant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join restaurant master rows to their metrics, which are null for restaurants with no orders."""
    return dimensions.with_metrics(
        restaurant_attributes(spark, data_dir),
        metrics.compute_restaurant_metrics(spark, data_dir),
    )


def zero_fill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer metrics with null counts and amounts filled with 0. Ratings, dates and modes stay null."""
    return _build_dimension(spark, data_dir, dimensions.CUSTOMER).drop(
        "customer_segment"
    )


def success_rate_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each rider's orders that were delivered."""
    riders = _build_dimension(spark, data_dir, dimensions.RIDER)
    return riders.select(
        "rider_id", "successful_deliveries", "total_deliveries", "success_rate_pct"
    )


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment and the two metrics that determine it."""
    customers = _build_dimension(spark, data_dir, dimensions.CUSTOMER)
    return customers.select(
        "customer_id", "total_orders", "lifetime_value", "customer_segment"
    )


def rider_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's tier and the two metrics that determine it."""
    riders = _build_dimension(spark, data_dir, dimensions.RIDER)
    return riders.select(
        "rider_id", "total_deliveries", "avg_customer_rating", "rider_tier"
    )


def restaurant_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's tier and the two metrics that determine it."""
    restaurants = _build_dimension(spark, data_dir, dimensions.RESTAURANT)
    return restaurants.select(
        "restaurant_id", "total_orders", "avg_rating_received", "restaurant_tier"
    )


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    return dimension.build(
        read_clean_orders(spark, data_dir),
        read_input(spark, data_dir, dimension.master_table),
    )
