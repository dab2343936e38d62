"""Restaurant revenue rankings and concentration analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import money_sum, safe_divide
from tiffin.operators.ranking import compute_global_running_totals
from tiffin.operators.rows import top_per_key
from tiffin.schemas import MONEY_TOTAL
from tiffin.sources.scratch import materialize

# ABC thresholds: a restaurant qualifies if those ranked above it account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_restaurants(
    orders: DataFrame, restaurants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` restaurants by revenue for each month and delivery city, with their revenue share."""
    market_keys = ["order_month", "city"]
    sales = materialize(
        orders.dropna(subset="restaurant_id")
        .groupBy("order_month", F.upper("city").alias("city"), "restaurant_id")
        .agg(F.count("*").alias("orders"), money_sum("grand_total").alias("revenue"))
    )
    rank_order = [F.desc("revenue"), F.desc("orders"), F.asc("restaurant_id")]
    restaurant_names = restaurants.groupBy("restaurant_id").agg(
        F.min("restaurant_name").alias("restaurant_name")
    )
    return (
        top_per_key(sales, market_keys, rank_order, top_n, "revenue_rank")
        .join(
            sales.groupBy(*market_keys).agg(F.sum("revenue").alias("market_revenue")),
            market_keys,
        )
        .join(restaurant_names, "restaurant_id", "left")
        .select(
            *(
                *market_keys,
                "revenue_rank",
                "restaurant_id",
                "restaurant_name",
                "orders",
                "revenue",
            ),
            safe_divide(F.col("revenue"), F.col("market_revenue")).alias(
                "revenue_share"
            ),
        )
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank all restaurants by revenue and add the cumulative revenue and ABC class."""
    orders_by_restaurant = orders.dropna(subset="restaurant_id").groupBy(
        "restaurant_id"
    )
    sales = orders_by_restaurant.agg(money_sum("grand_total").alias("revenue"))
    ranked, totals = compute_global_running_totals(
        sales,
        [F.desc("revenue"), F.asc("restaurant_id")],
        {"revenue_rank": F.lit(1), "cumulative_revenue": F.col("revenue")},
    )
    total = F.lit(totals["cumulative_revenue"])
    cumulative = F.col("cumulative_revenue").cast(MONEY_TOTAL)
    preceding_x100 = (cumulative - F.col("revenue")) * 100
    revenue_class = F.when(preceding_x100 < total * CLASS_A_PERCENT, "A").when(
        preceding_x100 < total * CLASS_B_PERCENT, "B"
    )
    return ranked.withColumns(
        {
            "cumulative_revenue": cumulative,
            "cumulative_share": safe_divide(cumulative, total),
            "revenue_class": revenue_class.otherwise("C"),
        }
    )
