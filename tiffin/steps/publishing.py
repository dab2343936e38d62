"""Steps that read the bronze views or publish a single view or table."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.bronze import BRONZE_VIEWS
from tiffin.schemas import RAW_TABLES
from tiffin.sources.inputs import input_path, read_input
from tiffin.sources.warehouse import Warehouse


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw orders through their bronze view, including invalid records."""
    return _read_bronze_view(spark, data_dir, "bronze_orders")


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw customers through their bronze view."""
    return _read_bronze_view(spark, data_dir, "bronze_customers")


def bronze_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw riders through their bronze view."""
    return _read_bronze_view(spark, data_dir, "bronze_riders")


def bronze_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw restaurants through their bronze view."""
    return _read_bronze_view(spark, data_dir, "bronze_restaurants")


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw orders to a table and read it through the catalog."""
    warehouse = Warehouse(spark)
    warehouse.table("raw", "raw_orders").replace(
        read_input(spark, data_dir, "raw_orders")
    )
    return warehouse.published("raw", "raw_orders")


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw customers to a table, create a view over it, and read the view through the catalog."""
    warehouse = Warehouse(spark)
    table = warehouse.table("raw", "raw_customers")
    table.replace(read_input(spark, data_dir, "raw_customers"))
    warehouse.publish_view("bronze", "bronze_customers", table)
    return warehouse.published("bronze", "bronze_customers")


def _read_bronze_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    warehouse = Warehouse(spark)
    source = BRONZE_VIEWS[view]
    table = warehouse.table("raw", source)
    table.attach(input_path(data_dir, source), RAW_TABLES[source])
    warehouse.publish_view("bronze", view, table)
    return warehouse.published("bronze", view)
