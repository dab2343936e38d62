"""A fact table partitioned by month, where each load overwrites only the affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import month_start
from tiffin.functions.measures import money_sum, zero_if_null
from tiffin.incremental.orders import OrderStore
from tiffin.operators.rows import union_by_name
from tiffin.settings import CleaningRules
from tiffin.sources.partitioning import Partitioning
from tiffin.sources.scratch import materialize
from tiffin.sources.warehouse import Warehouse


def monthly_fact_store(warehouse: Warehouse) -> OrderStore:
    """Return a store for the fact table, partitioned by ``order_month``."""
    partitioning = Partitioning(
        "order_month", "trunc(date(order_datetime), 'month')", is_coarse=True
    )
    return OrderStore.of_fact(warehouse, partitioning)


def load_months(
    store: OrderStore, records: DataFrame, rules: CleaningRules, load_id: str
) -> DataFrame:
    """Merge a load and report each month's row count and revenue before and after, and whether it was rewritten."""
    totals_before = materialize(_month_totals(store.table.read(), "before"))
    changes = store.merge(records, rules, load_id)
    changed_months = changes.groupBy(
        month_start(F.col("order_datetime").cast("date")).alias("order_month")
    ).count()
    return (
        union_by_name(
            [totals_before, _month_totals(store.table.read(), "after"), changed_months]
        )
        .groupBy("order_month")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            ),
            *(
                money_sum(name).alias(name)
                for name in ("revenue_before", "revenue_after")
            ),
            (F.count("count") > 0).alias("rewritten"),
        )
    )


def _month_totals(fact: DataFrame, suffix: str) -> DataFrame:
    agg_exprs = [
        F.count("*").alias(f"rows_{suffix}"),
        F.sum("grand_total").alias(f"revenue_{suffix}"),
    ]
    return fact.groupBy("order_month").agg(*agg_exprs)
