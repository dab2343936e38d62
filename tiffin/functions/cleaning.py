"""Column-level cleaning functions for order fields.

Casts are strict: in ANSI mode, a malformed number or timestamp fails the job instead of becoming null.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.schemas import MONEY, RATING, RAW_RATING
from tiffin.settings import UNKNOWN_CITY

MIN_RATING = 1
MAX_RATING = 5


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings to null. Tabs and non-breaking spaces are preserved."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_city(city: Column | str, service_cities: Iterable[str]) -> Column:
    """Return the trimmed city, preserving its case, if it is in ``service_cities``; otherwise return ``Unknown``."""
    trimmed = F.trim(city)
    return F.when(
        F.upper(trimmed).isin([name.upper() for name in service_cities]), trimmed
    ).otherwise(UNKNOWN_CITY)


def clamp_item_count(count: Column) -> Column:
    """Round the item count to an integer and clamp it to a minimum of 1. Null becomes 1."""
    return F.greatest(count.cast("decimal(10,0)").cast("int"), F.lit(1))


def clamp_amount(amount: Column) -> Column:
    """Cast the amount to ``MONEY``, replacing null and negative values with 0."""
    return F.greatest(amount.cast(MONEY), F.lit(0))


def clean_rating(rating: Column) -> Column:
    """Round the rating to one decimal place, or return null if it is out of range.

    The range is checked before rounding, so 5.04 is rejected even though it rounds to 5.
    """
    raw_rating = rating.cast(RAW_RATING)
    return F.when(
        raw_rating.between(MIN_RATING, MAX_RATING), F.round(raw_rating, 1).cast(RATING)
    )
