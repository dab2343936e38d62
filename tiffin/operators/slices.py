"""Range partitioning into contiguous slices, so that a window over a very large group can run as many small windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.hot_keys import find_hot_keys
from tiffin.operators.rows import union_by_name
from tiffin.session import task_count
from tiffin.sources.scratch import materialize

# Column holding each row's slice id, which is non-decreasing in the sort order.
SLICE_COLUMN = "_slice"


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add :data:`SLICE_COLUMN` by range-partitioning evenly on ``order_by``. Tied rows may span adjacent slices.

    The result is materialized because Spark samples the range boundaries, which would change on recomputation.
    """
    salted = df.withColumn("_copy", F.spark_partition_id())
    partitioned = salted.repartitionByRange(*order_by, "_copy").drop("_copy")
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice id for per-slice windows. Hash partitioning would give some tasks three or four slices."""
    return df.repartitionById(task_count(df.sparkSession), SLICE_COLUMN)


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add :data:`SLICE_COLUMN`, splitting each hot key into ranges of ``order_by``. Other keys get a single slice."""
    (hot_keys,) = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(SLICE_COLUMN, F.lit(0))
    hot_df, non_hot_df = hot_keys.split(df)
    return union_by_name(
        [
            non_hot_df.withColumn(SLICE_COLUMN, F.lit(0)),
            with_range_slices(hot_df, [*keys, *order_by]),
        ]
    )
