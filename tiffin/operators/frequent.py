"""Single-pass detection of frequent values (heavy hitters) that shuffles only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.session import task_count


def find_frequent_values(
    df: DataFrame, expressions: Sequence[str], min_support: float
) -> list[dict]:
    """For each SQL expression, return the values that may reach ``min_support``, with their estimated support.

    Support is the fraction of rows with a value. There are no false negatives. The estimation error is less than half
    of ``min_support``, so at most ``2 / min_support`` values are returned per expression.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(6 / min_support)
    sketches = (
        f"approx_top_k({expression}, {top_k}, {max_tracked})"
        for expression in expressions
    )
    # A single task merges all partial sketches, so the partition count must not grow with the input.
    total, *results = (
        df.coalesce(task_count(df.sparkSession))
        .selectExpr("count(*)", *sketches)
        .first()
    )
    return [
        {
            value: count / total
            for value, count in items
            if count >= total * min_support / 2
        }
        for items in results
    ]
