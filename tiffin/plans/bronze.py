"""The raw and bronze layers: unmodified source tables and a stable view over each."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import zero_if_null
from tiffin.operators.rows import union_with_label
from tiffin.schemas import RAW_TABLES
from tiffin.session import map_concurrently
from tiffin.sources.inputs import input_path
from tiffin.sources.warehouse import Warehouse

BRONZE_VIEWS = {
    "bronze_orders": "raw_orders",
    "bronze_customers": "raw_customers",
    "bronze_riders": "raw_riders",
    "bronze_restaurants": "raw_restaurants",
}


def store_raw_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the named raw tables with the given DataFrames and return the stored tables."""
    stored = map_concurrently(
        warehouse.spark,
        lambda name: warehouse.table("raw", name).replace(tables[name]),
        tables,
    )
    return dict(zip(tables, stored))


def attach_raw_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Attach the Parquet tables in ``data_dir`` as the raw layer in place, to avoid copying the input."""

    def attach_table(name: str) -> None:
        warehouse.table("raw", name).attach(
            input_path(data_dir, name), RAW_TABLES[name]
        )

    map_concurrently(warehouse.spark, attach_table, RAW_TABLES)


def publish_views(warehouse: Warehouse) -> None:
    """Publish the four bronze views. Downstream models read these, so a source can move without breaking them."""

    def publish_view(view_name: str) -> None:
        table = warehouse.table("raw", BRONZE_VIEWS[view_name])
        table.register()
        warehouse.publish_view("bronze", view_name, table)

    map_concurrently(warehouse.spark, publish_view, BRONZE_VIEWS)


def describe_views(warehouse: Warehouse) -> DataFrame:
    """Return the current row count, null count and column names of each bronze view."""
    view_stats = {
        name: _describe_view(warehouse.published("bronze", name))
        for name in BRONZE_VIEWS
    }
    return union_with_label(view_stats, "view_name")


def _describe_view(df: DataFrame) -> DataFrame:
    nulls_per_row = F.expr(
        " + ".join(f"int(`{column}` IS NULL)" for column in df.columns)
    )
    return df.agg(
        F.count("*").alias("row_count"),
        zero_if_null(F.sum(nulls_per_row)).alias("null_cells"),
        F.lit(",".join(df.columns)).alias("column_names"),
    )
