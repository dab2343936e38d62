"""Filtering and cleaning steps that transform raw orders into silver orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.plans import silver
from tiffin.schemas import FOREIGN_KEYS
from tiffin.settings import HISTORY_RULES
from tiffin.sources.inputs import read_input


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with non-null customer, rider and restaurant IDs. Blank IDs pass this filter."""
    return read_input(spark, data_dir, "raw_orders").filter(silver.has_all_keys())


def reject_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose order time is neither null nor in the future."""
    return read_input(spark, data_dir, "raw_orders").filter(
        silver.is_placed_as_of(HISTORY_RULES.as_of)
    )


def cast_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw row's order time to a wall-clock timestamp."""
    return _select_raw_and_cleaned(spark, data_dir, "order_datetime")


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each raw row's three foreign keys and convert empty strings to null."""
    return _select_raw_and_cleaned(spark, data_dir, *FOREIGN_KEYS)


def validate_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw row's city against the service area."""
    return _select_raw_and_cleaned(spark, data_dir, "city")


def trim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each raw row's cuisine, payment method and status."""
    return _select_raw_and_cleaned(spark, data_dir, *silver.CATEGORY_COLUMNS)


def clamp_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each raw row's item count to a minimum of 1."""
    return _select_raw_and_cleaned(spark, data_dir, "item_count")


def clamp_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each raw row's order total to a minimum of 0."""
    return _select_raw_and_cleaned(spark, data_dir, "order_total")


def clamp_delivery_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each raw row's delivery fee to a minimum of 0."""
    return _select_raw_and_cleaned(spark, data_dir, "delivery_fee")


def validate_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each raw row's rating, or set it to null if it is out of range."""
    return _select_raw_and_cleaned(spark, data_dir, "customer_rating")


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order, before derived columns are added."""
    return silver.deduplicate_orders(
        silver.clean_valid_records(
            read_input(spark, data_dir, "raw_orders"), HISTORY_RULES
        )
    )


def _select_raw_and_cleaned(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    cleaning_exprs = silver.cleaning_expressions(HISTORY_RULES.cities)
    pairs = [
        (F.col(name).alias(f"raw_{name}"), cleaning_exprs[name].alias(name))
        for name in columns
    ]
    return read_input(spark, data_dir, "raw_orders").select(
        "order_id", *(column for pair in pairs for column in pair)
    )
