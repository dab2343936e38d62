"""Generate synthetic orders whose foreign keys reference the given master tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import MAX_RATING, MIN_RATING
from tiffin.functions.dates import seconds_between, wall_clock
from tiffin.functions.draws import RandomColumnGenerator
from tiffin.operators.joins import look_up
from tiffin.operators.ranking import compute_global_running_totals
from tiffin.schemas import ORDERS
from tiffin.session import map_concurrently
from tiffin.settings import CANCELLED, DELIVERED, FAILED, RETURNED
from tiffin.synthetic.masters import format_serial_id

# Value distributions for generated orders: inclusive ranges, equally likely options, and percentages.
ITEM_COUNT_RANGE = (1, 8)
ORDER_TOTAL_RANGE = (80, 1500)
DELIVERY_FEES = (29, 39, 49, 59, 69, 79)
PAYMENT_METHODS = ("GCash", "Maya", "Credit Card", "Cash on Delivery", "ShopeePay")
STATUS_PERCENTS = {DELIVERED: 70, CANCELLED: 15, FAILED: 10, RETURNED: 5}
UNRATED_PERCENT = 20


def orders(
    num_rows: int,
    customers: DataFrame,
    riders: DataFrame,
    restaurants: DataFrame,
    seed: int,
    as_of: datetime,
) -> DataFrame:
    """Generate orders for the year before ``as_of``, sampling uniformly from each master's rows with non-null IDs.

    The city comes from the customer and the cuisine from the restaurant. Master rows are indexed and looked up with a
    join, so the master tables can be any size. The other order columns are generated afterwards to keep joins narrow.
    """
    spark = customers.sparkSession
    rng = RandomColumnGenerator(seed, F.col("id"))
    masters = {
        "customer_no": customers.select("customer_id", "city"),
        "rider_no": riders.select("rider_id"),
        "restaurant_no": restaurants.select("restaurant_id", "cuisine_type"),
    }
    indexed_masters, sizes = zip(
        *map_concurrently(
            spark,
            lambda index_col: _index_master_rows(masters[index_col], index_col),
            masters,
        )
    )
    if num_rows and not all(sizes):
        raise ValueError(
            "Orders can't be generated while a master table has no row with an id"
        )
    random_indices = {
        index_col: rng.integer(index_col, 1, max(size, 1))
        for index_col, size in zip(masters, sizes)
    }
    joined = look_up(
        spark.range(1, num_rows + 1).withColumns(random_indices),
        dict(zip(masters, indexed_masters)),
    )

    year_ago = wall_clock(as_of) - F.expr("INTERVAL 1 YEAR")
    offset_seconds = F.floor(
        rng.fraction("time") * seconds_between(year_ago, wall_clock(as_of))
    )
    rating = MIN_RATING + rng.fraction("rating") * (MAX_RATING - MIN_RATING)
    column_exprs = {
        "order_id": format_serial_id("ORD", "id", 6),
        "order_datetime": year_ago + F.make_dt_interval(secs=offset_seconds),
        "item_count": rng.integer("items", *ITEM_COUNT_RANGE),
        "order_total": rng.amount("total", *ORDER_TOTAL_RANGE),
        "delivery_fee": rng.one_of("fee", DELIVERY_FEES),
        "payment_method": rng.one_of("payment", PAYMENT_METHODS),
        "delivery_status": rng.weighted("status", STATUS_PERCENTS),
        "customer_rating": F.when(
            rng.integer("rated", 1, 100) > UNRATED_PERCENT, F.round(rating, 1)
        ),
    }
    return joined.withColumns(column_exprs).to(ORDERS)


def _index_master_rows(master: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Return the rows with non-null IDs, indexed in sorted order regardless of input order, and their count."""
    valid_rows = master.dropna(subset=master.columns[0])
    indexed, totals = compute_global_running_totals(
        valid_rows, valid_rows.columns, {index_col: F.lit(1)}
    )
    return indexed, totals[index_col]
