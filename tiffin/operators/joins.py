"""Skew-resistant equi-joins.

These joins never force a broadcast. If Spark's size estimate of a side is within
``spark.sql.autoBroadcastJoinThreshold``, the planner chooses the strategy. Otherwise, rows with hot keys are salted
across multiple tasks, and only their matching rows are replicated to each of those tasks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.hot_keys import HotKeys, find_hot_keys
from tiffin.operators.sizes import is_broadcastable, get_stricter_size_limits
from tiffin.session import session_settings

_SALT_COLUMN = "_salt"

# Broadcasts pass through the driver and every iteration creates new ones, so loops use a lower threshold.
_ITERATIVE_BROADCAST_LIMITS = {"spark.sql.autoBroadcastJoinThreshold": 64 * 1024}


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    return _salted_join(left, right, list(keys), how, null_safe=True)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    also: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``table``. Join keys must have the same names and types on both sides.

    Args:
        rows: The side to salt. Its columns come first in the result, in their original order.
        table: The side whose rows are replicated for hot keys.
        keys: The join key column or columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_safe: Whether to compare keys with null-safe equality.
        also: An additional join condition.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot_keys = None if is_broadcastable(table) else find_hot_keys(rows, keys)[0]
    return _salted_join(rows, table, keys, how, hot_keys, null_safe, also)


def look_up(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join several lookup tables, each on its own join key. Hot keys for all joins are detected in one pass."""
    shuffle_keys = [key for key, table in tables.items() if not is_broadcastable(table)]
    hot_keys_by_column = dict(
        zip(shuffle_keys, find_hot_keys(rows, *([key] for key in shuffle_keys)))
    )
    for key, table in tables.items():
        rows = _salted_join(rows, table, [key], "left", hot_keys_by_column.get(key))
    return rows


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to a table that changes on each iteration.

    ``rows`` is salted, repartitioned, sorted and cached once, so each iteration shuffles only the table, or broadcasts
    it if it is very small. Materialize the results before exiting the context.
    """
    if is_broadcastable(rows):
        yield lambda table: rows.join(table, key)
        return
    (hot_keys,) = find_hot_keys(rows, [key])
    keys = [key, _SALT_COLUMN] if hot_keys else [key]
    cached = (
        (_add_salt(rows, hot_keys) if hot_keys else rows)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        with session_settings(
            rows.sparkSession,
            get_stricter_size_limits(rows.sparkSession, _ITERATIVE_BROADCAST_LIMITS),
        ):
            yield lambda table: cached.join(
                _replicate_for_salts(table, hot_keys) if hot_keys else table, keys
            ).drop(_SALT_COLUMN)
    finally:
        cached.unpersist()


def _add_salt(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add a salt derived from the row's values and partition id. The partition id also spreads out exact duplicates.

    Both are deterministic and independent of row order, so a retried task sends each row to the same partition.
    """
    unhashable = [
        name for name, dtype in rows.dtypes if "map<" in dtype or "variant" in dtype
    ]
    hash_cols = (
        [f"`{name}`" for name in rows.columns if name not in unhashable]
        if unhashable
        else ["*"]
    )
    return rows.withColumn(
        _SALT_COLUMN,
        F.pmod(F.hash(*hash_cols, F.spark_partition_id()), hot_keys.pieces()),
    )


def _replicate_for_salts(table: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return table.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), hot_keys.pieces() - 1))
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeys | None = None,
    null_safe: bool = False,
    also: Column | None = None,
) -> DataFrame:
    if hot_keys:
        rows, table, keys = (
            _add_salt(rows, hot_keys),
            _replicate_for_salts(table, hot_keys),
            [*keys, _SALT_COLUMN],
        )
    key_aliases = {key: f"_partner_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    joined = rows.join(
        table.withColumnsRenamed(key_aliases),
        condition if also is None else condition & also,
        how,
    )
    return joined.drop(_SALT_COLUMN, *key_aliases.values())
