"""Inject defects into clean orders to test the cleaning rules at scale."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import wall_clock
from tiffin.functions.draws import RandomColumnGenerator
from tiffin.schemas import ORDERS

DEFECT_RATE = 0.08


def inject_defects(
    orders: DataFrame, seed: int, as_of: datetime, rate: float = DEFECT_RATE
) -> DataFrame:
    """Inject one of eight equally likely defects into each order with probability ``rate``, without a shuffle.

    ``source_order_id`` and ``defect`` record the original ID and defect type so tests can verify the cleaning output.
    For a given seed, random values depend only on ``order_id``, which should therefore be unique.
    """
    rng = RandomColumnGenerator(seed, F.col("source_order_id"))
    defects = _build_defect_expressions(rng, as_of)
    column_exprs = {name: F.col(name) for name in ORDERS.names}
    for defect_type, (column, invalid_value) in defects.items():
        column_exprs[column] = F.when(
            F.col("defect") == defect_type, invalid_value
        ).otherwise(column_exprs[column])
    return (
        orders.withColumn("source_order_id", F.col("order_id"))
        .withColumn(
            "defect",
            F.when(
                rng.fraction("is damaged") < rate, rng.one_of("defect", list(defects))
            ),
        )
        .withColumns(
            {
                field.name: column_exprs[field.name].cast(field.dataType)
                for field in ORDERS
            }
        )
        .select("source_order_id", "defect", *ORDERS.names)
    )


def _build_defect_expressions(
    rng: RandomColumnGenerator, as_of: datetime
) -> dict[str, tuple[str, Column]]:
    """Map each defect type to its target column and replacement value."""
    days_ahead = F.make_dt_interval(days=rng.integer("days ahead", 1, 60).cast("int"))
    return {
        "null_customer": ("customer_id", F.lit(None)),
        "null_rider": ("rider_id", F.lit(None)),
        "negative_order_total": (
            "order_total",
            rng.amount("negative total", -500, -80),
        ),
        "zero_item_count": ("item_count", F.lit(0)),
        "invalid_city": ("city", F.lit("XYZ")),
        "future_datetime": ("order_datetime", wall_clock(as_of) + days_ahead),
        "duplicate_order": ("order_id", F.lit("ORD000001")),
        "negative_delivery_fee": ("delivery_fee", -F.abs("delivery_fee")),
    }
