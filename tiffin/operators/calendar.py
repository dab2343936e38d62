"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import zero_if_null


def date_range_subquery(df: DataFrame, date_col: str = "order_date") -> Column:
    """Return a scalar subquery for the array of all dates from the earliest to the latest in ``df``."""
    return df.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], dates: Column, date_col: str = "order_date"
) -> DataFrame:
    """Return one row per key in ``df`` and date in the ``dates`` array, filling missing measures with 0."""
    date_spine = (
        df.select(*keys)
        .distinct()
        .withColumn("_days", dates)
        .select(*keys, F.explode("_days").alias(date_col))
    )
    measures = [column for column in df.columns if column not in (*keys, date_col)]
    return date_spine.join(df, [*keys, date_col], "left").withColumns(
        {name: zero_if_null(name) for name in measures}
    )
