"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.schemas import INPUT_TABLES, RAW_TABLES


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw orders and the three master tables, keyed by table name."""
    return {name: read_input(spark, data_dir, name) for name in RAW_TABLES}
