"""Named queries for development data. Each takes a session and an input directory whose tables set the output size."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.silver import read_clean_orders
from tiffin.settings import HISTORY_RULES
from tiffin.sources.csv_export import export_csv
from tiffin.sources.inputs import read_input, read_raw_tables
from tiffin.sources.scratch import materialize, new_scratch_path
from tiffin.sources.warehouse import Warehouse
from tiffin.synthetic import masters
from tiffin.synthetic.defects import inject_defects
from tiffin.synthetic.orders import orders
from tiffin.synthetic.sampling import extract_sample

SEED = 42


def generate_customers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Write synthetic customers to CSV, matching the source row count.

    The output is intended for load tests and contains no personal data. Only the source's row count is used.
    """
    num_rows = read_input(spark, data_dir, "raw_customers").count()
    return _export_csv(
        masters.customers(spark, num_rows, seed, HISTORY_RULES.as_of.date()),
        "raw_customers",
    )


def generate_riders(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Write synthetic riders to CSV, matching the source row count.

    Intended for load tests, with uniformly distributed cities and vehicles. Only the source's row count is used.
    """
    return _export_csv(
        masters.riders(spark, read_input(spark, data_dir, "raw_riders").count(), seed),
        "raw_riders",
    )


def generate_restaurants(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Write synthetic restaurants to CSV, matching the source row count.

    Intended for load tests, with uniformly distributed cities and cuisines. Only the source's row count is used.
    """
    num_rows = read_input(spark, data_dir, "raw_restaurants").count()
    return _export_csv(
        masters.build_restaurants(spark, num_rows, seed), "raw_restaurants"
    )


def generate_orders(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Write synthetic orders for the real customers, riders and restaurants to CSV, matching the source row count.

    Every foreign key matches a master row and every value is valid, so any row dropped during cleaning indicates a bug
    in the cleaning logic.
    """
    real_orders, *real_masters = read_raw_tables(spark, data_dir).values()
    return _export_csv(
        orders(real_orders.count(), *real_masters, seed, HISTORY_RULES.as_of),
        "raw_orders",
    )


def inject_errors(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the cleaned orders with defects injected into a random subset.

    One row per order; 8% get one of eight defects. ``defect`` and ``source_order_id`` are the ground truth for testing
    the cleaning rules.
    """
    return inject_defects(read_clean_orders(spark, data_dir), seed, HISTORY_RULES.as_of)


def extract_customer_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Write a consistent sample warehouse with the prefix ``scratch_sample_`` and return one row per sampled customer.

    Sampled customers keep all their orders, so lifetime metrics and joins behave as in the full warehouse.
    Multiply by ``weight`` to estimate totals.
    """
    target = Warehouse(spark, prefix="sample_")
    return extract_sample(
        target,
        read_clean_orders(spark, data_dir),
        read_raw_tables(spark, data_dir),
        seed,
    )


def _export_csv(table: DataFrame, name: str) -> DataFrame:
    """Export to CSV and return the materialized rows, since a CSV round trip would conflate empty and null cities."""
    materialized = materialize(table)
    export_csv(materialized, new_scratch_path(table.sparkSession, "generated"), name)
    return materialized
