"""Array algorithms as column expressions, for operators that must stay inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INDEX_BITS = 31


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it is evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` so the optimizer can't inline it into downstream lambdas, even during predicate pushdown."""
    return F.when(F.spark_partition_id() >= 0, value)


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        candidate = count.bitwiseOR(stride)
        return F.when(
            F.try_element_at(sorted_values, candidate) < value, candidate
        ).otherwise(count)

    return F.aggregate(_strides(sorted_values), F.lit(0), advance)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of longs in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_stride(element: Column, index: Column) -> Column:
            return F.when(index < stride, element).otherwise(
                combine(acc[index - stride], element)
            )

        return F.transform(acc, combine_at_stride)

    return let(
        values.cast("array<long>"),
        lambda longs: F.aggregate(F.reverse(_strides(longs)), longs, scan_step),
    )


def _strides(values: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    powers = F.expr(
        f"array({', '.join(str(1 << bit) for bit in reversed(range(_INDEX_BITS)))})"
    )
    return F.slice(powers, -F.length(F.bin(F.size(values))), _INDEX_BITS)
