"""The silver layer: one validated, cleaned row per order.

The steps run in a fixed order, because each affects the input of the next. Validation uses the raw values, so a blank
id passes and is then converted to null. Deduplication runs after validation, so an older valid version is kept over a
newer invalid one. The whole model requires one shuffle.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import cleaning, dates
from tiffin.operators.key_filter import KeyFilter
from tiffin.operators.rows import first_per_key, ascending_nulls_last, union_by_name
from tiffin.operators.sizes import scale_shuffle_partitions, is_broadcastable
from tiffin.schemas import FOREIGN_KEYS, MONEY, ORDERS
from tiffin.settings import HISTORY_RULES, CleaningRules
from tiffin.sources.inputs import read_input

SILVER_COLUMNS = (
    "order_id",
    "order_datetime",
    "order_date",
    "order_month",
    "order_hour",
    "order_day_of_week",
    "order_month_name",
    "customer_id",
    "rider_id",
    "restaurant_id",
    "city",
    "cuisine_type",
    "item_count",
    "order_total",
    "delivery_fee",
    "grand_total",
    "payment_method",
    "delivery_status",
    "customer_rating",
)
CATEGORY_COLUMNS = ("cuisine_type", "payment_method", "delivery_status")


def clean_orders(raw_orders: DataFrame, rules: CleaningRules) -> DataFrame:
    """Build the silver table from raw order records."""
    return with_derived_columns(
        deduplicate_orders(clean_valid_records(raw_orders, rules))
    )


def read_clean_orders(
    spark: SparkSession, data_dir: str, rules: CleaningRules = HISTORY_RULES
) -> DataFrame:
    """Read the raw orders in ``data_dir`` and compute the silver table on the fly."""
    return clean_orders(read_input(spark, data_dir, "raw_orders"), rules)


def split_and_clean_orders(
    raw_orders: DataFrame, rules: CleaningRules
) -> tuple[DataFrame, DataFrame]:
    """Return the result of :func:`clean_orders` in two parts: orders with possible duplicates, and those without.

    Only the former are shuffled and ranked. Identifying them triggers an eager scan of the ids.
    """
    possible_duplicates, unique_orders = KeyFilter.of(
        raw_orders.select("order_id"), only_repeated=True
    ).split(raw_orders)
    return clean_orders(possible_duplicates, rules), with_derived_columns(
        clean_valid_records(unique_orders, rules)
    )


def clean_stored_orders(raw_orders: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clean orders that are cheap to rescan, using :func:`split_and_clean_orders` for large inputs."""
    return (
        clean_orders(raw_orders, rules)
        if is_broadcastable(raw_orders)
        else union_by_name(split_and_clean_orders(raw_orders, rules))
    )


@contextmanager
def clean_history(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield the silver table for ``data_dir``, with :func:`scale_shuffle_partitions` active inside the block."""
    raw_orders = read_input(spark, data_dir, "raw_orders")
    with scale_shuffle_partitions(raw_orders):
        yield clean_stored_orders(raw_orders, HISTORY_RULES)


def order_time() -> Column:
    """Return the order timestamp, whether the source column is a timestamp or a string."""
    return F.col("order_datetime").cast("timestamp_ntz")


def has_all_keys() -> Column:
    """Check that a raw record has non-null customer, rider and restaurant ids."""
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in FOREIGN_KEYS))


def is_placed_as_of(as_of: datetime) -> Column:
    """Check that a raw record's order timestamp is non-null and no later than ``as_of``."""
    placed_at = order_time()
    return placed_at.isNotNull() & (placed_at <= dates.wall_clock(as_of))


def faults(as_of: datetime) -> dict[str, Column]:
    """Return the validation error conditions for raw records, keyed by name in priority order."""
    return {
        "null_customer": F.isnull("customer_id"),
        "null_rider": F.isnull("rider_id"),
        "null_restaurant": F.isnull("restaurant_id"),
        "null_datetime": F.isnull("order_datetime"),
        "future_datetime": order_time() > dates.wall_clock(as_of),
    }


def first_validation_error(as_of: datetime) -> Column:
    """Return the name of a raw record's first validation error, or null if it is valid."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in faults(as_of).items())
    )


def cleaning_expressions(valid_cities: Iterable[str]) -> dict[str, Column]:
    """Return the cleaning expression for each order column. ``order_id`` is left unchanged."""
    return {
        "order_datetime": order_time(),
        **{key: cleaning.trim_to_null(key) for key in FOREIGN_KEYS},
        **{category: F.trim(category) for category in CATEGORY_COLUMNS},
        "city": cleaning.clean_city("city", valid_cities),
        "item_count": cleaning.clamp_item_count(F.col("item_count")),
        "order_total": cleaning.clamp_amount(F.col("order_total")),
        "delivery_fee": cleaning.clamp_amount(F.col("delivery_fee")),
        "customer_rating": cleaning.clean_rating(F.col("customer_rating")),
    }


def clean_valid_records(raw_orders: DataFrame, rules: CleaningRules) -> DataFrame:
    """Filter to valid records and clean them, keeping all versions of an order and any extra columns."""
    return raw_orders.filter(has_all_keys() & is_placed_as_of(rules.as_of)).withColumns(
        cleaning_expressions(rules.cities)
    )


def version_order() -> list[Column]:
    """Return the sort order for an order's cleaned versions: latest timestamp first, then highest total.

    Ties are broken by the remaining columns in ascending order, so the result never depends on arrival order.
    """
    priority_columns = ("order_datetime", "order_total")
    tiebreakers = [
        column
        for column in ORDERS.names
        if column not in ("order_id", *priority_columns)
    ]
    return [*map(F.desc, priority_columns), *ascending_nulls_last(tiebreakers)]


def deduplicate_orders(versions: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Keep the top-ranked version per order id, treating null as one id. ``tiebreakers`` rank equal versions."""
    return first_per_key(versions, ["order_id"], [*version_order(), *tiebreakers])


def derived_columns() -> dict[str, Column]:
    """Return expressions for the date parts and grand total of a cleaned order."""
    order_date = F.col("order_datetime").cast("date")
    return {
        "order_date": order_date,
        "order_month": dates.month_start(order_date),
        "order_hour": dates.hour_of_day("order_datetime"),
        "order_day_of_week": dates.day_name(order_date),
        "order_month_name": dates.month_name(order_date),
        "grand_total": (F.col("order_total") + F.col("delivery_fee")).cast(MONEY),
    }


def with_derived_columns(orders: DataFrame) -> DataFrame:
    """Add the derived columns to cleaned orders and project to the silver schema."""
    return orders.withColumns(derived_columns()).selectExpr(*SILVER_COLUMNS)
