"""Exact column profiles of a table."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tiffin.operators.rows import single_row, union_by_name

# Type-specific measures, as (applicable types, SQL expression, result type).
_TYPED_MEASURES = {
    "blank_count": (StringType, "sum(IF(trim(value) = '', count, 0))", "bigint"),
    "padded_count": (
        StringType,
        "sum(IF(trim(value) NOT IN ('', value), count, 0))",
        "bigint",
    ),
    "max_length": (StringType, "max(length(value))", "int"),
    "min_number": (NumericType, "min(value)", "decimal(24,6)"),
    "max_number": (NumericType, "max(value)", "decimal(24,6)"),
    "min_time": ((DateType, TimestampNTZType), "min(value)", "timestamp_ntz"),
    "max_time": ((DateType, TimestampNTZType), "max(value)", "timestamp_ntz"),
}


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its null, distinct and padded counts, maximum length and value range.

    Columns of the same type are unpivoted and counted per value, so each cell is read once and shuffled at most once.
    One ``count(DISTINCT)`` per column would instead copy every row, at full width, once per column.
    """
    columns_by_type = defaultdict(list)
    for field in table.schema:
        columns_by_type[field.dataType].append(field.name)
    return union_by_name(
        _profile_columns_of_type(table, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )


def _profile_columns_of_type(
    table: DataFrame, columns: list[str], data_type: DataType
) -> DataFrame:
    value_counts = (
        table.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is profiled even when the table is empty.
    placeholders = single_row(
        table.sparkSession, column_name=F.explode(F.lit(columns)), count=F.lit(0)
    )
    measures = [
        "sum(count) AS row_count",
        "sum(IF(value IS NULL, count, 0)) AS null_count",
    ]
    measures.append("count(value) AS distinct_count")
    for name, (applicable_types, sql, result_type) in _TYPED_MEASURES.items():
        measures.append(
            f"CAST({sql if isinstance(data_type, applicable_types) else 'NULL'} AS {result_type}) AS {name}"
        )
    return (
        union_by_name([value_counts, placeholders])
        .groupBy("column_name")
        .agg(*map(F.expr, measures))
    )
