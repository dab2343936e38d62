"""Date and time functions for timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session time zone,
which shifts times that fall in a daylight-saving gap. The functions here are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = "Mon Tue Wed Thu Fri Sat Sun".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()

# Buckets start at a midnight earlier than any record, so offsets are non-negative and integer division rounds down.
_BUCKET_ORIGIN = datetime.min


def wall_clock(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, dropping any time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'")


def month_start(date_col: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def hour_of_day(timestamp: Column | str) -> Column:
    """Extract the hour of the day, from 0 to 23."""
    return F.hour(timestamp).cast("smallint")


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def day_name(date_col: Column | str) -> Column:
    """Return the abbreviated weekday name, ``Mon`` to ``Sun``."""
    return F.get(F.lit(DAY_NAMES), F.weekday(date_col))


def month_name(date_col: Column | str) -> Column:
    """Return the English month name, right-padded with spaces to the length of the longest name."""
    width = max(map(len, MONTH_NAMES))
    return F.element_at(
        F.lit([name.ljust(width) for name in MONTH_NAMES]), F.month(date_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return F.call_function(
        "div", timestamp - wall_clock(_BUCKET_ORIGIN), F.lit(bucket_width)
    )


def time_bucket_start(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the start of the :func:`time_bucket` containing the timestamp."""
    return wall_clock(_BUCKET_ORIGIN) + time_bucket(timestamp, bucket_width) * F.lit(
        bucket_width
    )
