"""All-time order metrics per customer, rider or restaurant. Orders of every status are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import exact_mean
from tiffin.schemas import MEAN_RATING, MONEY, MONEY_TOTAL
from tiffin.settings import CANCELLED, DELIVERED, FAILED

MEASURED_COLUMNS = (
    "order_date",
    "delivery_status",
    "grand_total",
    "delivery_fee",
    "customer_rating",
)

# The columns for which each role's dimension reports a mode or a distinct count.
MODE_COLUMNS = {
    "customer": ("city", "payment_method"),
    "rider": ("city",),
    "restaurant": ("city",),
}
DISTINCT_COUNT_COLUMNS = {
    "customer": (),
    "rider": ("customer_id",),
    "restaurant": ("customer_id",),
}

# Additive metrics, mapped to the per-order SQL expression to sum.
_SUM_EXPRESSIONS = {
    "orders": "1",
    "delivered": f"int(delivery_status <=> '{DELIVERED}')",
    "cancelled": f"int(delivery_status <=> '{CANCELLED}')",
    "failed": f"int(delivery_status <=> '{FAILED}')",
    "revenue": "grand_total",
    "fees": "delivery_fee",
    "rating_sum": "customer_rating",
    "ratings": "int(customer_rating IS NOT NULL)",
}
_DATE_AGGREGATES = {"first_date": "min", "last_date": "max"}


def unpivot_by_role(
    orders: DataFrame, roles: Sequence[str], *columns: str
) -> DataFrame:
    """Unpivot orders to one row per ``role`` (such as ``rider``) with a non-null ``id``, keeping ``columns``."""
    renamed = orders.withColumnsRenamed({f"{role}_id": role for role in roles})
    return renamed.unpivot(list(columns), list(roles), "role", "id").dropna(subset="id")


def summarise_orders(
    orders: DataFrame,
    keys: Sequence[str],
    mode_cols: Sequence[str] = (),
    distinct_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate orders to one row per non-null key, with counts, totals, exact means and first and last dates.

    Each column in ``mode_cols`` adds ``top_<column>``, its most frequent non-null value (the lowest on ties), and each
    in ``distinct_cols`` adds ``distinct_<column>``. Select only what you need: the optimizer prunes unused aggregates.

    The orders are scanned once, with map-side aggregation before every shuffle. A restaurant chain's customers are
    distributed across all tasks, whereas ``mode`` would keep a map per key in memory.
    """
    return merge_partial_aggregates(
        compute_partial_aggregates(orders, keys, mode_cols, distinct_cols),
        keys,
        mode_cols,
        distinct_cols,
    )


def compute_partial_aggregates(
    orders: DataFrame,
    keys: Sequence[str],
    mode_cols: Sequence[str],
    distinct_cols: Sequence[str],
    sign_col: str | None = None,
) -> DataFrame:
    """Count ``rows`` per key, ``facet`` and ``value``, where ``facet`` indexes into ``mode_cols + distinct_cols``.

    Each column in ``distinct_cols`` produces one row per key, with its distinct count in ``rows``. Sums and dates are
    aggregated on the first facet only, so list the lowest-cardinality column first. ``sign_col`` names a column that
    weights each order by 1 or -1.
    """
    keyed_orders = orders.dropna(subset=list(keys))
    values_sql = ", ".join(
        f"string({column})" for column in (*mode_cols, *distinct_cols)
    )
    sign_sql = f" * {sign_col}" if sign_col else ""
    facet_filter = "FILTER (WHERE facet = 0)" if values_sql else ""
    agg_exprs = [
        f"sum({expr}{sign_sql}) {facet_filter} AS {name}"
        for name, expr in _SUM_EXPRESSIONS.items()
    ]
    agg_exprs += [
        f"{agg_func}(order_date) {facet_filter} AS {name}"
        for name, agg_func in _DATE_AGGREGATES.items()
    ]
    if not values_sql:
        return keyed_orders.groupBy(*keys).agg(*map(F.expr, agg_exprs))
    value_counts = (
        keyed_orders.selectExpr(
            "*", f"posexplode(array({values_sql})) AS (facet, value)"
        )
        .groupBy(*keys, "facet", "value")
        .agg(
            (F.sum(sign_col) if sign_col else F.count("*")).alias("rows"),
            *map(F.expr, agg_exprs),
        )
    )
    if not distinct_cols:
        return value_counts
    # Computing a mode requires a sort. Aggregate the distinct-count values first to exclude them from it.
    is_mode = f"facet < {len(mode_cols)}"
    count_expr = F.expr(f"sum(IF({is_mode}, rows, int(value IS NOT NULL))) AS rows")
    return value_counts.groupBy(
        *keys, "facet", F.expr(f"IF({is_mode}, value, NULL) AS value")
    ).agg(count_expr, *_merge_expressions())


def merge_partial_aggregates(
    partials: DataFrame,
    keys: Sequence[str],
    mode_cols: Sequence[str],
    distinct_cols: Sequence[str],
) -> DataFrame:
    """Merge the output of :func:`compute_partial_aggregates` into the summary described in :func:`summarise_orders`."""
    mode_exprs = [
        f"min_by(value, struct(-rows, value)) FILTER (WHERE facet = {facet} AND value IS NOT NULL) AS top_{name}"
        for facet, name in enumerate(mode_cols)
    ]
    distinct_exprs = [
        f"sum(IF(facet = {facet}, rows, 0)) AS distinct_{name}"
        for facet, name in enumerate(distinct_cols, len(mode_cols))
    ]
    return (
        partials.groupBy(*keys)
        .agg(*_merge_expressions(), *map(F.expr, mode_exprs + distinct_exprs))
        .withColumns(
            {
                "mean_value": exact_mean(F.col("revenue"), F.col("orders"), MONEY),
                "mean_rating": exact_mean(
                    F.col("rating_sum"), F.col("ratings"), MEAN_RATING
                ),
                "revenue": F.col("revenue").cast(MONEY_TOTAL),
                "fees": F.col("fees").cast(MONEY_TOTAL),
            }
        )
    )


def summarise_by_role(orders: DataFrame, role: str) -> DataFrame:
    """Run :func:`summarise_orders` with the key and columns needed for a role's dimension."""
    return summarise_orders(
        orders, [f"{role}_id"], MODE_COLUMNS[role], DISTINCT_COUNT_COLUMNS[role]
    )


def customer_metrics(summary: DataFrame) -> DataFrame:
    """Select each customer's order and spend metrics, preferred payment method and most frequent city."""
    return summary.selectExpr(
        "customer_id",
        "orders AS total_orders",
        "revenue AS lifetime_value",
        "mean_value AS avg_order_value",
        "mean_rating AS avg_rating_given",
        "first_date AS first_order_date",
        "last_date AS last_order_date",
        "delivered AS delivered_orders",
        "cancelled AS cancelled_orders",
        "top_payment_method AS preferred_payment",
        "top_city AS most_ordered_from_city",
    )


def rider_metrics(summary: DataFrame) -> DataFrame:
    """Select each rider's delivery, rating, fee and customer metrics."""
    return summary.selectExpr(
        "rider_id",
        "orders AS total_deliveries",
        "delivered AS successful_deliveries",
        "failed AS failed_deliveries",
        "cancelled AS cancelled_deliveries",
        "mean_rating AS avg_customer_rating",
        "fees AS total_delivery_fees_earned",
        "distinct_customer_id AS unique_customers_served",
        "top_city AS most_active_city",
        "first_date AS first_delivery_date",
        "last_date AS last_delivery_date",
    )


def restaurant_metrics(summary: DataFrame) -> DataFrame:
    """Select each restaurant's order volume, revenue, rating and customer metrics."""
    return summary.selectExpr(
        "restaurant_id",
        "orders AS total_orders",
        "delivered AS successful_orders",
        "revenue AS total_revenue",
        "mean_value AS avg_order_value",
        "mean_rating AS avg_rating_received",
        "distinct_customer_id AS unique_customers",
        "top_city AS most_common_delivery_city",
        "first_date AS first_order_date",
        "last_date AS last_order_date",
    )


def _merge_expressions() -> list[Column]:
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in (
            dict.fromkeys(_SUM_EXPRESSIONS, "sum") | _DATE_AGGREGATES
        ).items()
    ]
