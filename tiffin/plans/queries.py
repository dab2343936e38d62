"""Named queries that load, build and publish the warehouse.

Each takes a session and an input directory, runs one job in a new warehouse under ``spark.checkpoint.dir``, and returns
the job's stored output. To persist a warehouse between runs, call the jobs directly or use the CLI.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.measures import zero_if_null
from tiffin.operators.rows import union_with_label
from tiffin.plans import bronze, dimensions, loading, refresh
from tiffin.plans.fact import build_delivery_fact
from tiffin.plans.silver import clean_history, read_clean_orders
from tiffin.schemas import ORDERS
from tiffin.settings import HISTORY_RULES, CleaningRules
from tiffin.sources.inputs import read_input, read_raw_tables
from tiffin.sources.scratch import materialize, new_scratch_path, scratch_scope
from tiffin.sources.warehouse import Warehouse

# What-if scenario: a mid-year cutoff with a different set of service cities.
MID_YEAR_RULES = CleaningRules(
    datetime(2024, 7, 1), ("Manila", "Quezon City", "Cebu", "Puerto Añilao")
)
PREVIOUS_MONTH_RULES = CleaningRules(datetime(2024, 12, 1))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four raw tables as CSV and return the records read back from the files.

    The round trip shows that no data was lost: all values are preserved, except that empty strings become null.
    ``source_table`` identifies each row's table.
    """
    return loading.export_tables(
        read_raw_tables(spark, data_dir), new_scratch_path(spark, "export")
    )


def publish_bronze_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze views and profile them before and after reloading the raw orders with the feed.

    Returns one row per ``phase`` and view, with its row count, null count and column names. The views are not
    republished between phases, which shows that downstream models pick up a reload automatically.
    """
    warehouse = Warehouse(spark)
    raw_tables = bronze.store_raw_tables(warehouse, read_raw_tables(spark, data_dir))
    bronze.publish_views(warehouse)
    initial_stats = materialize(bronze.describe_views(warehouse))
    feed_orders = read_input(spark, data_dir, "order_feed").select(*ORDERS.names)
    warehouse.table("raw", "raw_orders").replace(
        raw_tables["raw_orders"].unionByName(feed_orders)
    )
    return union_with_label(
        {"published": initial_stats, "reloaded": bronze.describe_views(warehouse)},
        "phase",
    )


def silver_orders(
    spark: SparkSession, data_dir: str, rules: CleaningRules = HISTORY_RULES
) -> DataFrame:
    """Publish the validated, repaired and deduplicated orders.

    Returns one row per order id. Every gold table, report and model derives from these rows, so the cleaning rules are
    defined once, in :mod:`tiffin.plans.silver`.
    """
    table = refresh.get_model_table(Warehouse(spark), refresh.SILVER_TABLE)
    return table.replace(read_clean_orders(spark, data_dir, rules))


def silver_orders_with_overrides(
    spark: SparkSession, data_dir: str, rules: CleaningRules = MID_YEAR_RULES
) -> DataFrame:
    """Publish orders cleaned with a different cutoff and service area, alongside the regular silver table.

    This gives a point-in-time snapshot. Versions after the cutoff are excluded before deduplication, so each order
    appears as it was known at that time.
    """
    table = Warehouse(spark).table("silver", "silver_orders_with_overrides")
    return table.replace(read_clean_orders(spark, data_dir, rules))


def fct_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivery fact table.

    Returns one row per cleaned order. The time-of-day segment and the status, weekend and high-value flags are
    precomputed so that all reports use the same definitions.
    """
    table = refresh.get_model_table(Warehouse(spark), refresh.FACT_TABLE)
    return table.replace(build_delivery_fact(read_clean_orders(spark, data_dir)))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension.

    Returns one row per master row, with the customer's order counts, spend, most frequent city and payment method, and
    segment: VIP, Regular, New or Inactive.
    """
    return _publish_dimension(spark, data_dir, dimensions.CUSTOMER)


def dim_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rider dimension.

    Returns one row per master row, with the rider's delivery counts, success rate, rating, fees, unique customers and
    tier: Elite, Experienced, Active or Inactive.
    """
    return _publish_dimension(spark, data_dir, dimensions.RIDER)


def dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the restaurant dimension.

    Returns one row per master row, with the restaurant's order counts, revenue, rating, unique customers and tier:
    Top Rated, Popular, Active or New / Inactive.
    """
    return _publish_dimension(spark, data_dir, dimensions.RESTAURANT)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return one row per published view or table.

    Each row has the object's layer, kind and row count, plus a monetary control total in ``amount`` for reconciling
    two runs.
    """
    warehouse = Warehouse(spark)
    refresh.refresh(warehouse, HISTORY_RULES, data_dir)
    return refresh.build_inventory(warehouse)


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop a refresh before the dimensions, resume it, and report on both phases.

    Returns one row per ``phase`` and table, with the ``as_of`` it was built with. While the run is stopped, the
    dimensions still hold the previous month's complete data. Resuming needs only the warehouse location.
    """
    warehouse = Warehouse(spark)
    refresh.refresh(warehouse, PREVIOUS_MONTH_RULES, data_dir)
    refresh.RefreshRun.start(warehouse, HISTORY_RULES).build(
        [refresh.SILVER_TABLE, refresh.FACT_TABLE]
    )
    stopped_report = materialize(refresh.build_freshness_report(warehouse))
    reopened = Warehouse(spark, warehouse.location, prefix=warehouse.prefix)
    refresh.resume(reopened)
    return union_with_label(
        {
            "stopped": stopped_report,
            "resumed": refresh.build_freshness_report(reopened),
        },
        "phase",
    )


def _publish_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    df = dimension.build(
        read_clean_orders(spark, data_dir),
        read_input(spark, data_dir, dimension.master_table),
    )
    return refresh.get_model_table(Warehouse(spark), dimension.name).replace(df)
