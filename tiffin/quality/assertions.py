"""Key, referential integrity and value tests for the gold tables.

Tests count failing rows instead of raising, so all of them always run. Row-level tests share one scan of their table,
without a shuffle. Id tests share one aggregation of row counts per id across the fact and dimension tables, so they
need no join and are unaffected by key skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import MAX_RATING, MIN_RATING
from tiffin.operators.rows import union_by_name, union_with_label
from tiffin.operators.sizes import scale_shuffle_partitions
from tiffin.plans.dimensions import DIMENSIONS
from tiffin.plans.refresh import FACT_TABLE, GOLD_TABLES, get_model_table
from tiffin.settings import STATUSES
from tiffin.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RowTest:
    """A column test evaluated independently for each row. Null values pass."""

    column: str
    name: str
    fails: Column


@dataclass(frozen=True)
class IdTest:
    """An id column test in which all rows with the same id pass or fail together.

    ``fails`` is a SQL predicate over ``id`` and its row count in each table. Each count is exposed as a column named
    after the table.
    """

    table: str
    column: str
    name: str
    fails: str


def accepted_values(column: str, values: Sequence[str]) -> RowTest:
    """Require the value to exactly match one of ``values``."""
    return RowTest(column, "accepted_values", ~F.col(column).isin(*values))


def in_range(column: str, min_value: int, max_value: int | None = None) -> RowTest:
    """Require the value to be at least ``min_value`` and, if given, at most ``max_value``."""
    value = F.col(column)
    return RowTest(
        column,
        "range",
        (
            value < min_value
            if max_value is None
            else ~value.between(min_value, max_value)
        ),
    )


def not_null(table: str, column: str) -> IdTest:
    """Require the id to be non-null. This is the only test that fails on nulls."""
    return IdTest(table, column, "not_null", "id IS NULL")


def unique(table: str, column: str) -> IdTest:
    """Require the id to be unique within the table."""
    return IdTest(table, column, "unique", f"id IS NOT NULL AND {table} > 1")


def relationship(table: str, column: str, parent: str) -> IdTest:
    """Require the id to exist in the same column of ``parent``, which must have its own test on that column."""
    return IdTest(table, column, "relationship", f"id IS NOT NULL AND {parent} = 0")


def check_rows(
    table_name: str, table: DataFrame, tests: Sequence[RowTest]
) -> DataFrame:
    """Evaluate row-level tests in a single scan and return one result row per test."""
    failure_counts = (
        F.count_if(test.fails).alias(f"failures_{i}") for i, test in enumerate(tests)
    )
    results = (
        _result_struct_sql(table_name, test, "tested_rows", f"failures_{i}")
        for i, test in enumerate(tests)
    )
    return table.agg(F.count("*").alias("tested_rows"), *failure_counts).selectExpr(
        f"inline(array({', '.join(results)}))"
    )


def check_ids(tables: Mapping[str, DataFrame], tests: Sequence[IdTest]) -> DataFrame:
    """Return one result row per id test, shuffling the tested columns once. ``tables`` is keyed by table name."""
    columns_by_table = {
        name: sorted({test.column for test in tests if test.table == name})
        for name in tables
    }
    unpivoted = {
        name: tables[name].unpivot([], columns, "column_name", "id")
        for name, columns in columns_by_table.items()
        if columns
    }
    rows_per_id = (
        union_with_label(unpivoted, "table_name")
        .groupBy("column_name", "id")
        .agg(
            *(F.count_if(F.col("table_name") == name).alias(name) for name in unpivoted)
        )
    )

    def row_count_sql(test: IdTest, condition: str) -> str:
        return f"coalesce(sum({test.table}) FILTER (WHERE column_name = '{test.column}' AND {condition}), 0)"

    results = (
        _result_struct_sql(
            test.table,
            test,
            row_count_sql(test, "true"),
            row_count_sql(test, test.fails),
        )
        for test in tests
    )
    return rows_per_id.selectExpr(f"array({', '.join(results)}) AS results").select(
        F.inline("results")
    )


def check_star_schema(gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate all standard tests on the four gold tables, keyed by name. The results include passing tests."""
    value_tests = [
        accepted_values("delivery_status", STATUSES),
        in_range("item_count", 1),
        in_range("order_total", 0),
        in_range("delivery_fee", 0),
        in_range("customer_rating", MIN_RATING, MAX_RATING),
    ]
    id_tests = [not_null(FACT_TABLE, "order_id"), unique(FACT_TABLE, "order_id")]
    for name, dimension in DIMENSIONS.items():
        id_tests += [
            not_null(FACT_TABLE, dimension.key),
            relationship(FACT_TABLE, dimension.key, parent=name),
        ]
        id_tests += [not_null(name, dimension.key), unique(name, dimension.key)]
    results = union_by_name(
        [
            check_rows(FACT_TABLE, gold_tables[FACT_TABLE], value_tests),
            check_ids(gold_tables, id_tests),
        ]
    )
    return results.withColumn("passed", F.col("failures") == 0)


def run_warehouse_tests(warehouse: Warehouse) -> DataFrame:
    """Test the stored gold tables and write the results to ``audit.test_results``."""
    gold_tables = {
        name: get_model_table(warehouse, name).read() for name in GOLD_TABLES
    }
    with scale_shuffle_partitions(gold_tables[FACT_TABLE]):
        return warehouse.table("audit", "test_results").replace(
            check_star_schema(gold_tables)
        )


def _result_struct_sql(
    table: str, test: RowTest | IdTest, tested_rows: str, failures: str
) -> str:
    label_fields = f"'{table}' AS table_name, '{test.column}' AS column_name, '{test.name}' AS test"
    return (
        f"struct({label_fields}, {tested_rows} AS tested_rows, {failures} AS failures)"
    )
