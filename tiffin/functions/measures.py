"""Sums, means and rates with fixed result types and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tiffin.functions.labels import has_status
from tiffin.schemas import MEAN_RATING, MONEY_TOTAL, PERCENT


def to_money_total(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return to_money_total(F.sum(amount))


def status_count(status: str) -> Column:
    """Count the orders in a group whose delivery status exactly matches ``status``."""
    return F.count_if(has_status(status))


def exact_mean(total: Column, count: Column, result_type: DecimalType) -> Column:
    """Divide a non-negative total by a count, rounding half up once to two decimals. Return null if the count is 0.

    Spark's decimal ``avg`` already rounds to a fixed scale, so rounding again would turn 4.494995 into 4.50 and
    incorrectly promote a rider to a higher tier. Integer division avoids this double rounding.
    """
    hundredths = F.call_function(
        "div", total * 200 + count, F.nullif(count * 2, F.lit(0))
    )
    return (hundredths.cast("decimal(20,0)") / 100).cast(result_type)


def mean_rating(rating: Column | str = "customer_rating") -> Column:
    """Compute the :func:`exact_mean` of the non-null ratings in a group."""
    return exact_mean(F.sum(rating), F.count(rating), MEAN_RATING)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage, rounded once to two decimals. Return 0 if ``denominator`` is 0 or null."""
    return zero_if_null(exact_mean(numerator * 100, denominator, PERCENT)).cast(PERCENT)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
