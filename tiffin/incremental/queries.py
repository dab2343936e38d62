"""Named queries that apply the order feed and customer updates to the historical export.

Each takes a SparkSession and a directory of input tables, writes the initial state to a new warehouse under
``spark.checkpoint.dir``, applies the changes, and returns the stored result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tiffin.incremental import fact_months, history
from tiffin.incremental.tables import split_by_range
from tiffin.operators.sizes import materialize_if_large
from tiffin.plans.bronze import attach_raw_tables
from tiffin.plans.dimensions import CUSTOMER, RESTAURANT
from tiffin.plans.refresh import (
    BUILT_TABLES,
    GOLD_TABLES,
    build_inventory,
    get_model_table,
)
from tiffin.plans.silver import read_clean_orders
from tiffin.settings import FEED_RULES, HISTORY_RULES
from tiffin.sources.inputs import read_input
from tiffin.sources.scratch import materialize, scratch_scope
from tiffin.sources.warehouse import Warehouse


def replace_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a fact table partitioned by month and return each month's totals before and after.

    ``rewritten`` flags months with inserted, updated or deleted orders. Files in the other partitions are untouched,
    so data derived from them stays valid.
    """
    store = fact_months.monthly_fact_store(Warehouse(spark))
    store.reset(read_input(spark, data_dir, "raw_orders"), HISTORY_RULES)
    return fact_months.load_months(
        store, read_input(spark, data_dir, "order_feed"), FEED_RULES, "feed"
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 customer history.

    One row per customer and ``version_no``, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Unlike
    the customer dimension, which holds only the current state, it retains past versions.
    """
    with scratch_scope():
        return (
            Warehouse(spark)
            .table("gold", "customer_history")
            .replace(_customer_versions(spark, data_dir))
        )


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's home city at order time and their current home city.

    One row per order. Reports grouped by ``home_city`` do not change when a customer moves. ``home_city`` is null if
    the account wasn't open at order time.
    """
    orders = read_clean_orders(spark, data_dir).select(
        "order_id", "order_datetime", "customer_id", "grand_total"
    )
    return history.with_customer_version(
        materialize_if_large(orders), _customer_versions(spark, data_dir)
    )


def _customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, updates = (
        read_input(spark, data_dir, name)
        for name in ("raw_customers", "customer_updates")
    )
    return history.build_customer_versions(customers, updates)
