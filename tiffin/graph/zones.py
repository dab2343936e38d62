"""Infer operating zones by community detection on the bipartite rider-restaurant graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import look_up, repeated_join, salted_join
from tiffin.operators.rows import first_per_key, union_with_label
from tiffin.sources.scratch import materialize, release


def find_zones(orders: DataFrame) -> DataFrame:
    """Assign each rider and restaurant to one zone, labelled with a rider id.

    Uses modularity-maximising label propagation (Barber and Clark, Phys. Rev. E 80, 2009). Each rider starts in its own
    zone. Restaurants and riders then alternately join the zone where their shared orders most exceed the number
    expected for its size, so a hub such as a large chain does not merge zones. Alternating updates prevent oscillation,
    and ties go to the lowest label, so the result is deterministic. Each update materializes only one row per id.

    Runs until no label changes. Convergence is guaranteed because each change either increases modularity, or leaves
    it equal and lowers a label.
    """
    node_keys = ["rider_id", "restaurant_id"]
    pairs = materialize(
        orders.dropna(subset=node_keys)
        .groupBy(*node_keys)
        .agg(F.count("*").alias("shared"))
    )
    total_orders = pairs.agg(F.sum("shared")).first()[0] or 1
    order_counts = {
        key: pairs.groupBy(key).agg(F.sum("shared").alias(f"{key}_orders"))
        for key in node_keys
    }
    edges = materialize(look_up(pairs, order_counts))

    previous = materialize(
        order_counts["rider_id"]
        .toDF("rider_id", "orders")
        .withColumn("zone_id", F.col("rider_id"))
    )
    with repeated_join(edges, "rider_id") as join_on_rider, repeated_join(
        edges, "restaurant_id"
    ) as join_on_restaurant:
        while True:
            restaurants = _propagate_labels(
                "restaurant_id", previous, join_on_rider, total_orders
            )
            riders = _propagate_labels(
                "rider_id", restaurants, join_on_restaurant, total_orders
            )
            if riders.join(previous, ["rider_id", "zone_id"], "left_anti").isEmpty():
                break
            release(previous, restaurants)
            previous = riders
    by_role = {"rider": riders, "restaurant": restaurants}
    nodes = union_with_label(
        {
            role: df.withColumnRenamed(f"{role}_id", "id")
            for role, df in by_role.items()
        },
        "role",
    )
    # Fall back to a single zone when no community structure is found.
    zone = (
        F.col("zone_id")
        if _modularity(nodes, total_orders) > 0
        else F.lit("everywhere")
    )
    return nodes.select("role", "id", "orders", zone.alias("zone_id"))


def _propagate_labels(
    key: str,
    neighbours: DataFrame,
    join_edges: Callable[[DataFrame], DataFrame],
    total_orders: int,
) -> DataFrame:
    """Pick the highest-gain neighbouring ``zone_id`` for each ``key``, with its ``orders`` and ``shared`` counts."""
    volumes = neighbours.groupBy("zone_id").agg(F.sum("orders").alias("volume"))
    labels = salted_join(neighbours.drop("orders", "shared"), volumes, "zone_id")
    candidates = (
        join_edges(labels)
        .groupBy(key, "zone_id")
        .agg(
            F.sum("shared").alias("shared"),
            F.max(f"{key}_orders").alias("orders"),
            F.max("volume").alias("volume"),
        )
    )
    # Use exact integer arithmetic: rounding errors could break ties inconsistently and prevent convergence.
    gain = F.expr(
        f"CAST(shared AS decimal(18, 0)) * {total_orders} - CAST(orders AS decimal(18, 0)) * volume"
    )
    return materialize(
        first_per_key(candidates, [key], [gain.desc(), F.asc("zone_id")]).drop("volume")
    )


def _modularity(nodes: DataFrame, total_orders: int) -> float:
    """Compute modularity. Riders are updated last, so their ``shared`` counts cover all intra-zone orders."""
    intra_share = F.expr("sum(IF(role = 'rider', shared, 0))") / total_orders
    per_zone = nodes.groupBy("zone_id").agg(
        (intra_share - (F.sum("orders") / (2 * total_orders)) ** 2).alias("gain")
    )
    return per_zone.agg(F.sum("gain")).first()[0] or 0.0
