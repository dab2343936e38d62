"""Distribution drift between a new load and historical orders.

A load can be wrong even when every record passes validation, for example after a renamed payment method, a change of
price unit or a missing city. These problems only show up when comparing distributions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import safe_divide
from tiffin.operators.joins import salted_join
from tiffin.operators.rows import explode_records, union_with_label
from tiffin.sources.scratch import materialize

_DATASET_LABELS = ("history", "load")


def compute_distribution_drift(history: DataFrame, load: DataFrame) -> DataFrame:
    """Compare two sets of fact rows, returning one row per attribute if both are non-empty.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 if they have no value in common.
    ``new_values`` counts the values found only in the load. ``moved_most`` is the value whose share changed most,
    from ``history_share`` to ``load_share``. Null is treated as a separate value.
    """
    attribute_values = explode_records(
        {"attribute": name, "value": value.cast("string")}
        for name, value in _drift_attributes().items()
    )
    counts = materialize(
        union_with_label(dict(zip(_DATASET_LABELS, (history, load))), "side")
        .select("side", attribute_values)
        .groupBy("attribute", "value")
        .agg(
            *(
                F.count_if(F.col("side") == label).alias(label)
                for label in _DATASET_LABELS
            )
        )
    )
    totals = counts.groupBy("attribute").agg(
        *(F.sum(label).alias(f"{label}_orders") for label in _DATASET_LABELS)
    )
    shares = {
        f"{label}_share": safe_divide(F.col(label), F.col(f"{label}_orders"))
        for label in _DATASET_LABELS
    }
    # Scale the share difference by both totals to get an integer, so equal changes tie exactly.
    scaled_change = F.expr(
        "abs(CAST(load AS decimal(18)) * history_orders - CAST(history AS decimal(18)) * load_orders)"
    )
    sort_key = F.struct(-scaled_change, F.isnull("value"), "value")
    return (
        salted_join(
            counts,
            totals.filter("history_orders > 0 AND load_orders > 0"),
            "attribute",
            "inner",
        )
        .withColumns({**shares, "moved_most": F.col("value")})
        .groupBy("attribute", "history_orders", "load_orders")
        .agg(
            (F.sum(F.abs(F.col("load_share") - F.col("history_share"))) / 2).alias(
                "drift"
            ),
            F.count_if(F.col("history") == 0).alias("new_values"),
            F.min_by(F.struct("moved_most", *shares), sort_key).alias("largest"),
        )
        .select("*", "largest.*")
        .drop("largest")
    )


def _drift_attributes() -> dict[str, Column]:
    return {
        **{
            name: F.upper(name)
            for name in ("city", "cuisine_type", "payment_method", "delivery_status")
        },
        **{
            name: F.col(name)
            for name in ("time_of_day_segment", "is_high_value_order", "item_count")
        },
        "customer_rating": F.floor("customer_rating"),
    }
