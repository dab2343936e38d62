"""Helpers for selecting, unioning and reshaping rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.session import task_count

_NUMBERS_PER_BLOCK = 1024


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``. Null is treated as a regular key value.

    Spark plans this pattern with a window group limit on both sides of the shuffle: each map task emits at most ``n``
    rows per key, which limits the data that a hot key sends to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return the standard tie-breaking sort order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames like :func:`union_by_name`, prepending a ``label_col`` column with each DataFrame's name."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_range(df: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into one row per integer from 1 to its value. Long ranges are spread across partitions."""
    blocks = df.withColumn(
        "_first", F.expr(f"explode(sequence(1L, {column}, {_NUMBERS_PER_BLOCK}))")
    )
    numbers = F.expr(
        f"explode(sequence(_first, least(_first + {_NUMBERS_PER_BLOCK - 1}, {column})))"
    )
    return (
        blocks.repartition(task_count(df.sparkSession), *blocks.columns)
        .withColumn(column, numbers)
        .drop("_first")
    )


def single_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame of constant expressions. Unlike ``createDataFrame``, it needs no Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        *(column.alias(name) for name, column in columns.items())
    )


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Return a generator expression that emits one row per record. Plain strings in a record are literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in mapping order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
