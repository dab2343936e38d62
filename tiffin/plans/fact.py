"""The delivery fact table: a projection of the silver orders, with no join and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import labels
from tiffin.settings import CANCELLED, DELIVERED, FAILED

# Silver columns passed through to the fact table: keys, time, descriptive attributes, measures.
PASSTHROUGH_COLUMNS = (
    "order_id",
    "customer_id",
    "rider_id",
    "restaurant_id",
    "order_datetime",
    "order_date",
    "order_month",
    "order_hour",
    "order_day_of_week",
    "city",
    "cuisine_type",
    "payment_method",
    "delivery_status",
    "item_count",
    "order_total",
    "delivery_fee",
    "grand_total",
    "customer_rating",
)


def build_delivery_fact(orders: DataFrame) -> DataFrame:
    """Build one fact row per silver order, with status flags and time segments. Orders with no master row are kept."""
    return orders.selectExpr(*PASSTHROUGH_COLUMNS).withColumns(_flags_and_segments())


def _flags_and_segments() -> dict[str, Column]:
    return {
        "is_delivered": labels.has_status(DELIVERED),
        "is_cancelled": labels.has_status(CANCELLED),
        "is_failed": labels.has_status(FAILED),
        "is_rated": F.isnotnull("customer_rating"),
        "time_of_day_segment": labels.time_of_day_segment(F.col("order_hour")),
        "is_weekend": labels.is_weekend(F.col("order_day_of_week")),
        "is_high_value_order": labels.is_high_value(F.col("order_total")),
    }
