"""Catalog registration that exposes warehouse tables to SQL users and reporting tools.

All tables are external, so these operations never modify data files.
"""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# The table property that marks a table as registered by this module and stores the DDL it was created with.
_DEFINITION_PROPERTY = "tiffin.definition"


def validate_identifier(name: str) -> str:
    """Validate that ``name`` is safe as both an SQL identifier and a directory name, and return it."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} can't be used as the name of a layer or table")
    return name


def sql_text(value: object) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, path: str) -> None:
    """Create a catalog schema if it doesn't exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {validate_identifier(name)} LOCATION {sql_text(path)}"
        )


def register_view(spark: SparkSession, name: str, table: str) -> None:
    """Create or replace ``name`` as a pass-through view of ``table`` that stores no data and reflects reloads."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} WITH SCHEMA EVOLUTION AS SELECT * FROM {table}"
    )


def register_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Register the Parquet files in ``path`` as ``name``. The table stays available unless its schema changes."""
    definition = _build_table_ddl(schema)
    location_clause = f"LOCATION {sql_text(path)}"
    if _get_registered_definition(spark, name) == definition:
        spark.sql(f"ALTER TABLE {name} SET {location_clause}")
    else:
        _recreate_table(spark, name, definition, location_clause)


def register_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    column: str,
    changed_partitions: Sequence = (),
) -> None:
    """Register ``name`` as a Parquet table partitioned by ``column``.

    If the table is already registered with the same definition and ``changed_partitions`` is given, only those
    partitions are added, so the number of metastore calls doesn't grow with the table.
    """
    definition = f"{_build_table_ddl(schema)} PARTITIONED BY ({column}) LOCATION {sql_text(path)}"
    definition_matches = _get_registered_definition(spark, name) == definition
    if not definition_matches:
        _recreate_table(spark, name, definition)
    if definition_matches and changed_partitions:
        partition_specs = " ".join(
            f"PARTITION ({column} = {sql_text(value)})" for value in changed_partitions
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
    else:
        spark.catalog.recoverPartitions(name)


def _build_table_ddl(schema: StructType) -> str:
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    return f"({columns}) USING parquet"


def _get_registered_definition(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if _DEFINITION_PROPERTY not in properties:
        raise ValueError(
            f"{name} belongs to someone else; give the warehouse another prefix"
        )
    return properties[_DEFINITION_PROPERTY]


def _recreate_table(
    spark: SparkSession, name: str, definition: str, location_clause: str = ""
) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} {definition} {location_clause} TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = {sql_text(definition)})"
    )
