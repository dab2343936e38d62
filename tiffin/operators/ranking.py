"""Running totals, global ranks and exact percentiles, without sorting a whole group in one task.

Each splits the sort order into contiguous slices, sums within each slice, and adds the total of the preceding slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.measures import zero_if_null
from tiffin.operators.joins import null_safe_join
from tiffin.operators.sizes import materialize_if_large
from tiffin.operators.slices import (
    SLICE_COLUMN,
    repartition_by_slice,
    with_range_slices,
)

# Number of log-scale slices per factor of e. The full 64-bit range needs fewer than 3,000 slices.
_SLICES_PER_MAGNITUDE = 32


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_expr: Column,
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the running total of ``amount`` per key as ``name``, and the key's grand total as ``<name>_overall``.

    ``slice_expr`` must be non-decreasing in ``order_by``, for example the date when ordering by timestamp.
    """
    sliced = df.withColumns({SLICE_COLUMN: slice_expr, "_amount": amount})
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    amount_sum = F.sum("_amount")
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(amount_sum.alias("_amount"))
        .select(
            *keys,
            SLICE_COLUMN,
            zero_if_null(amount_sum.over(offset_window)).alias("_before"),
            amount_sum.over(Window.partitionBy(*keys)).alias(f"{name}_overall"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(
            sliced.withColumn(name, amount_sum.over(running_window)),
            offsets,
            [*keys, SLICE_COLUMN],
        )
        .withColumn(name, F.col(name) + F.col("_before"))
        .drop(SLICE_COLUMN, "_amount", "_before")
    )


def compute_global_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    """Add a global running total of each amount, ordered by ``order_by``; also return each amount's grand total.

    Slices stay balanced even when the leading sort column is skewed. One row per slice is collected to the driver.
    """
    sliced = with_range_slices(df, order_by).withColumns(amounts)
    per_slice = sliced.groupBy(SLICE_COLUMN).agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in amounts)
    )
    sums_by_slice = {row[SLICE_COLUMN]: row for row in per_slice.collect()}
    slice_count = max(sums_by_slice, default=0) + 1
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals, grand_totals = {}, {}
    for name in amounts:
        subtotals = (
            sums_by_slice[slice_id][name] if slice_id in sums_by_slice else 0
            for slice_id in range(slice_count)
        )
        *offsets, grand_totals[name] = accumulate(subtotals, initial=0)
        running_totals[name] = F.sum(name).over(running_window) + F.expr(
            f"array({', '.join(map(str, offsets))})[{SLICE_COLUMN}]"
        )
    return (
        repartition_by_slice(sliced).withColumns(running_totals).drop(SLICE_COLUMN),
        grand_totals,
    )


def value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Build a cumulative distribution with one row per key and distinct numeric value of ``value_col``.

    Use it with :func:`percentile` in a ``groupBy(keys)``. ``measures`` are additional aggregates per distinct value.
    The output ``weight`` is the sum of the input ``weight`` column if present, otherwise the row count. Null values are
    retained but excluded from percentiles.
    """
    weight = F.sum("weight") if "weight" in df.columns else F.count("*")
    value_counts = materialize_if_large(
        df.groupBy(*keys, value_col).agg(weight.alias("weight"), *measures)
    )
    value = F.col(value_col).cast("double")
    log_bucket = F.floor(
        F.signum(value) * F.log1p(F.abs(value)) * _SLICES_PER_MAGNITUDE
    )
    non_null_weight = F.when(value.isNotNull(), F.col("weight"))
    return with_running_total(
        value_counts, keys, [value_col], log_bucket, non_null_weight, "at_or_below"
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the exact nearest-rank percentile of a :func:`value_distribution`."""
    return F.expr(
        f"min(IF(at_or_below * 100 >= at_or_below_overall * {percent}, `{value_col}`, NULL))"
    )
