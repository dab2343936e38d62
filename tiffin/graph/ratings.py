"""Decompose order ratings into rider and restaurant effects."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.iteration import iterate
from tiffin.operators.joins import repeated_join
from tiffin.operators.rows import union_with_label
from tiffin.sources.scratch import materialize


def compute_adjusted_ratings(
    orders: DataFrame, iterations: int = 10, prior_orders: int = 5
) -> DataFrame:
    """Compute each rider's and restaurant's mean rating, both raw and adjusted for the other party's effect.

    A rating is modelled as the global mean plus a restaurant effect plus a rider effect, fitted by alternating least
    squares. Each effect is regularised as if the id had ``prior_orders`` extra orders rated at the mean, which shrinks
    effects based on few ratings towards zero.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    pairs = materialize(
        orders.dropna(subset=["rider_id", "restaurant_id", "customer_rating"])
        .groupBy("rider_id", "restaurant_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("customer_rating").cast("double").alias("points"),
        )
    )
    global_mean = (
        pairs.selectExpr("try_divide(sum(points), sum(orders))").first()[0] or 0.0
    )
    residual_sum = F.sum(
        F.col("points") - F.col("orders") * (F.col("effect") + global_mean)
    )
    agg_exprs = [
        F.expr("sum(orders) AS rated_orders"),
        F.expr("sum(points) / sum(orders) AS raw_rating"),
        (residual_sum / (F.sum("orders") + prior_orders)).alias("effect"),
    ]

    def fit(
        key: str, join_pairs: Callable[[DataFrame], DataFrame], other_effects: DataFrame
    ) -> DataFrame:
        return (
            join_pairs(other_effects.drop("rated_orders", "raw_rating"))
            .groupBy(key)
            .agg(*agg_exprs)
        )

    with repeated_join(pairs, "rider_id") as join_on_rider, repeated_join(
        pairs, "restaurant_id"
    ) as join_on_restaurant:
        restaurants = iterate(
            pairs.withColumn("effect", F.lit(0.0))
            .groupBy("restaurant_id")
            .agg(*agg_exprs),
            lambda current: fit(
                "restaurant_id",
                join_on_rider,
                fit("rider_id", join_on_restaurant, current),
            ),
            iterations - 1,
            store_every=3,
        )
        riders = materialize(fit("rider_id", join_on_restaurant, restaurants))
    by_role = {"rider": riders, "restaurant": restaurants}
    fitted = union_with_label(
        {
            role: df.withColumnRenamed(f"{role}_id", "id")
            for role, df in by_role.items()
        },
        "role",
    )
    return fitted.withColumn("adjusted_rating", F.col("effect") + global_mean).drop(
        "effect"
    )
