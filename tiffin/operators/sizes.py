"""Tuning based on the optimizer's DataFrame size estimates. These affect only execution, never results."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import session_settings
from tiffin.sources.scratch import materialize

# Compressed bytes scanned per task. Order records take 10 to 40 times as much space in a sort or hash table.
TASK_BYTES = 16 * 1024 * 1024

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PARTITIONS_PER_SCAN_TASK = 3
_MAX_PARTITIONS = 4096

# The optimizer reports at least this value when a DataFrame's size is unknown.
_UNKNOWN_BYTES = 2**50


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for a scan but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is small enough to broadcast.

    Use this for inputs that are expensive to compute: hot key detection causes a large input to be read twice.
    """
    return df if is_broadcastable(df) else materialize(df)


def scale_shuffle_partitions(
    scan_df: DataFrame, scale_factor: int = 1
) -> AbstractContextManager:
    """Return a context manager that sizes partitions for a job on ``scale_factor`` times the size of ``scan_df``.

    Larger inputs get more tasks instead of larger tasks that spill. Session settings that already give smaller tasks
    are preserved. Compute the results before exiting the context.
    """
    spark = scan_df.sparkSession
    estimated_bytes = estimate_size_bytes(scan_df)
    total_bytes = (
        estimated_bytes * scale_factor if estimated_bytes < _UNKNOWN_BYTES else 0
    )
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES // 2,
    }
    settings = (
        get_stricter_size_limits(spark, limits) if total_bytes > TASK_BYTES else {}
    )
    num_partitions = min(
        total_bytes // TASK_BYTES * _PARTITIONS_PER_SCAN_TASK, _MAX_PARTITIONS
    )
    if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS)):
        settings[_SHUFFLE_PARTITIONS] = str(num_partitions)
    return session_settings(spark, settings)


def get_stricter_size_limits(
    spark: SparkSession, limits: dict[str, int]
) -> dict[str, str]:
    """Return the byte limits that are lower than the session's current values for the same config keys."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    current_sizes = {
        key: size for key in limits if not (size := spark.conf.get(key)).startswith("-")
    }
    return {
        key: str(limits[key])
        for key, size in current_sizes.items()
        if parse_bytes(size) > limits[key]
    }
