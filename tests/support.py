"""Helpers for building small test inputs and comparing results."""

import math
import shutil
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.schemas import INPUT_TABLES
from tiffin.sources.warehouse import Table
from tiffin.specs import load_specification


def make_order(
    order_id: str | None, when: str | datetime | None = "2024-05-06 12:00", **overrides
) -> dict:
    """Build a valid raw order with optional field overrides."""
    return {
        "order_id": order_id,
        "order_datetime": when,
        "customer_id": "C1",
        "rider_id": "R1",
        "restaurant_id": "T1",
        "city": "Cebu",
        "cuisine_type": "Noodles",
        "item_count": 2,
        "order_total": 100,
        "delivery_fee": 29,
        "payment_method": "Cash",
        "delivery_status": "Delivered",
        "customer_rating": 4,
        **overrides,
    }


def make_feed_records(
    orders: Iterable[dict], first_id: int = 1, arrived_at: str = "2025-01-10 12:00"
) -> list[dict]:
    """Convert orders to feed records with sequential record IDs."""
    return [
        {"record_id": record_id, "arrived_at": arrived_at, **row}
        for record_id, row in enumerate(orders, first_id)
    ]


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table, casting values to the schema's decimal and temporal types. Missing values become null."""
    arrow_schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [
            {
                field.name: _convert_value(row.get(field.name), field.type)
                for field in arrow_schema
            }
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it emits half of its first batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise RuntimeError("executor lost")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def killed_while_swapping(monkeypatch, table_name: str) -> Iterator[None]:
    """Inject and expect a crash after the table's old partitions are deleted but before the new ones are written."""
    original_overwrite = Table._overwrite

    def delete_partitions_and_fail(table, content, partitions):
        if not table.folder.endswith(f"/{table_name}"):
            return original_overwrite(table, content, partitions)
        for partition in partitions:
            shutil.rmtree(
                Path(
                    urlparse(table.path).path,
                    f"{table.partitioning.column}={partition}",
                ),
                ignore_errors=True,
            )
        raise RuntimeError("killed")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="killed"):
        patch.setattr(Table, "_overwrite", delete_partitions_and_fail)
        yield


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive example scores higher than a negative one."""
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. The sort key ignores floats because their last digits can differ between engines."""
    return sorted(
        rows,
        key=lambda row: [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ],
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a directory of input tables."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def expected_rows(spec_name: str, data_dir: str | Path) -> list[dict]:
    """Run the named SQL specification and return its rows."""
    return run_sql(data_dir, load_specification(spec_name)).to_pylist()


def assert_meets_specification(
    result_df: DataFrame, spec_name: str, data_dir: str | Path
) -> None:
    """Assert that the result's column names, types and rows match the output of the named SQL specification."""
    expected = run_sql(data_dir, load_specification(spec_name))
    actual_schema = to_arrow_schema(result_df.schema)
    assert [(field.name, field.type) for field in actual_schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(
        collect_sorted_rows(result_df),
        zip(*(column.to_pylist() for column in expected.columns)),
    )


def _convert_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        timestamp = datetime.fromisoformat(value)
        return timestamp.date() if pa.types.is_date(data_type) else timestamp
    return value


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
