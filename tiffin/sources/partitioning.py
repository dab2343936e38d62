"""Table partitioning strategies that let a load read and overwrite only a subset of partitions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.sources.catalog import sql_text

# SQL templates that derive a partition value from a timestamp, for each time grain. Values sort chronologically.
GRAIN_EXPRESSIONS = {
    "month": "left(string({}), 7)",
    "day": "left(string({}), 10)",
    "hour": "replace(left(string({}), 13), ' ', '-')",
}
_HOURS_PER_GRAIN = {"month": 31 * 24, "day": 24}

# Hash partitioning with at most this many buckets is treated as coarse, like monthly partitioning.
_FEW_BUCKETS = 16

# A partition is fragmented if it has more than _FEW_FILES files plus one per _ROWS_PER_FILE rows.
_FEW_FILES = 8
_ROWS_PER_FILE = 100_000

# For ID range partitioning: the maximum ID prefix length, and the bucket count multiplier that allows for table growth.
_MAX_PREFIX_LENGTH = 24
_GROWTH_HEADROOM = 16


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme.

    Attributes:
        column: The partition column; there is one directory per value.
        expression: The SQL expression that computes it. Values must be non-null and valid in a directory name without
            escaping, such as numbers, dates or period labels.
        is_coarse: Whether there are few enough partitions for every task to write a file to each, which avoids a
            shuffle before the write.
        grain: The time grain, if the table is partitioned by time.
    """

    column: str
    expression: str
    is_coarse: bool = False
    grain: str | None = None

    def limited_to(self, partitions: Sequence) -> "Partitioning":
        """Return a copy that fails on rows outside ``partitions``, to avoid overwriting other partitions."""
        error_expr = (
            "raise_error('A row lies outside the partitions that are being replaced')"
        )
        return replace(
            self,
            expression=f"IF({self.is_among(partitions)}, {self.expression}, {error_expr})",
        )

    def is_among(self, partitions: Sequence) -> str:
        """Return an SQL predicate that matches rows in any of ``partitions``."""
        return (
            f"string({self.expression}) IN ({', '.join(map(sql_text, partitions))})"
            if partitions
            else "false"
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.withColumn(self.column, F.expr(self.expression))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, unless the partitioning is coarse, rebalance on it for well-sized files.

        Large partitions are split across multiple tasks.
        """
        return (
            self.labelled(df)
            if self.is_coarse
            else self.labelled(df).hint("rebalance", self.column)
        )

    def gathered_where_scattered(self, scan_df: DataFrame) -> DataFrame:
        """Like :meth:`gathered`, but only shuffle partitions that are fragmented across many scan tasks."""
        if self.is_coarse:
            return self.labelled(scan_df)
        partition_tasks_df = self.labelled(scan_df).select(
            self.column, F.spark_partition_id().alias("task")
        )
        is_fragmented = (
            F.count_distinct("task") > _FEW_FILES + F.count("*") / _ROWS_PER_FILE
        )
        partition_flags = (
            partition_tasks_df.groupBy(self.column).agg(is_fragmented).collect()
        )
        needs_shuffle = F.expr(
            self.is_among(
                [partition for partition, fragmented in partition_flags if fragmented]
            )
        )
        return self.labelled(scan_df.filter(~needs_shuffle)).unionByName(
            self.gathered(scan_df.filter(needs_shuffle))
        )


def partition_by_period(time_column: str, grain: str) -> Partitioning:
    """Partition by month, day or hour."""
    return Partitioning(
        "period", GRAIN_EXPRESSIONS[grain].format(time_column), grain == "month", grain
    )


def partition_by_hash(keys: Sequence[str], num_buckets: int) -> Partitioning:
    """Partition into ``num_buckets`` buckets by hashing the given columns or SQL expressions."""
    return Partitioning(
        "bucket",
        f"int(pmod(xxhash64({', '.join(keys)}), {num_buckets}))",
        num_buckets <= _FEW_BUCKETS,
    )


def partition_by_id_range(df: DataFrame, key: str, min_ranges: int) -> Partitioning:
    """Partition by hashed ID prefix into at least ``min_ranges`` buckets, co-locating IDs issued close together."""
    if min_ranges == 1:
        return partition_by_hash([key], 1)
    prefix_counts = (
        F.approx_count_distinct(F.left(key, F.lit(length + 1)))
        for length in range(_MAX_PREFIX_LENGTH)
    )
    prefix_exprs = (
        f"left({key}, {length})"
        for length, count in enumerate(df.agg(*prefix_counts).first(), 1)
        if count >= min_ranges
    )
    return partition_by_hash([next(prefix_exprs, key)], min_ranges * _GROWTH_HEADROOM)


def choose_partition_grain(
    df: DataFrame, time_column: str, max_partition_rows: int
) -> str:
    """Return the coarsest time grain estimated to fit within ``max_partition_rows``, falling back to ``hour``.

    The estimate uses the average row count of non-empty hours.
    """
    active_hours = F.approx_count_distinct(
        F.xxhash64(F.col(time_column).cast("date"), F.hour(time_column))
    )
    rows_per_hour = df.agg(
        F.count(time_column) / F.greatest(active_hours, F.lit(1))
    ).first()[0]
    return next(
        (
            grain
            for grain, hours in _HOURS_PER_GRAIN.items()
            if rows_per_hour * hours <= max_partition_rows
        ),
        "hour",
    )
