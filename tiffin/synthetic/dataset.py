"""Generate a complete set of synthetic raw tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.schemas import ORDERS
from tiffin.synthetic import masters
from tiffin.synthetic.defects import DEFECT_RATE, inject_defects
from tiffin.synthetic.orders import orders

# Row counts per table for a small demo dataset.
DEFAULT_SIZES = {
    "raw_orders": 1500,
    "raw_customers": 300,
    "raw_riders": 50,
    "raw_restaurants": 200,
}


def generate_raw_tables(
    spark: SparkSession,
    row_counts: Mapping[str, int],
    seed: int,
    as_of: datetime,
    defect_rate: float = DEFECT_RATE,
) -> dict[str, DataFrame]:
    """Return the four raw tables by name. Order foreign keys match master rows unless nulled by an injected defect."""
    master_tables = {
        "raw_customers": masters.customers(
            spark, row_counts["raw_customers"], seed, as_of.date()
        ),
        "raw_riders": masters.riders(spark, row_counts["raw_riders"], seed),
        "raw_restaurants": masters.build_restaurants(
            spark, row_counts["raw_restaurants"], seed
        ),
    }
    valid_orders = orders(
        row_counts["raw_orders"], *master_tables.values(), seed, as_of
    )
    return {
        "raw_orders": inject_defects(valid_orders, seed, as_of, defect_rate).select(
            *ORDERS.names
        ),
        **master_tables,
    }
