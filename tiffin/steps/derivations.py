"""Derived order columns in the silver and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.fact import PASSTHROUGH_COLUMNS, build_delivery_fact
from tiffin.plans.silver import read_clean_orders


def order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's calendar date."""
    return _select_from_silver(spark, data_dir, "order_datetime", "order_date")


def order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day of each order's month."""
    return _select_from_silver(spark, data_dir, "order_datetime", "order_month")


def order_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's hour of day."""
    return _select_from_silver(spark, data_dir, "order_datetime", "order_hour")


def order_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's abbreviated weekday name."""
    return _select_from_silver(spark, data_dir, "order_datetime", "order_day_of_week")


def order_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's padded month name."""
    return _select_from_silver(spark, data_dir, "order_datetime", "order_month_name")


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each order's cleaned total and cleaned delivery fee."""
    return _select_from_silver(
        spark, data_dir, "order_total", "delivery_fee", "grand_total"
    )


def fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns passed through unchanged from silver to the fact table."""
    return _select_from_fact(spark, data_dir, *PASSTHROUGH_COLUMNS[1:])


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's three monetary measures from the fact table, rounded to whole cents."""
    return _select_from_fact(
        spark, data_dir, "order_total", "delivery_fee", "grand_total"
    )


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's three status flags, which are null when the status is null."""
    return _select_from_fact(
        spark, data_dir, "delivery_status", "is_delivered", "is_cancelled", "is_failed"
    )


def is_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders that have a valid rating."""
    return _select_from_fact(spark, data_dir, "customer_rating", "is_rated")


def time_of_day_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's time-of-day segment."""
    return _select_from_fact(spark, data_dir, "order_hour", "time_of_day_segment")


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders placed on a weekend."""
    return _select_from_fact(spark, data_dir, "order_day_of_week", "is_weekend")


def is_high_value_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose total, excluding the delivery fee, exceeds the high-value threshold."""
    return _select_from_fact(spark, data_dir, "order_total", "is_high_value_order")


def _select_from_silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_clean_orders(spark, data_dir).select("order_id", *columns)


def _select_from_fact(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return build_delivery_fact(read_clean_orders(spark, data_dir)).select(
        "order_id", *columns
    )
