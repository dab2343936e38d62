"""Tests for the iterative graph jobs against pure-Python reference implementations."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    expected_rows,
    make_df,
    make_order,
    collect_sorted_rows,
    write_inputs,
)
from tiffin.graph import queries
from tiffin.graph.zones import find_zones
from tiffin.plans.silver import read_clean_orders
from tiffin.schemas import ORDERS


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    tables = generate_edge_case_tables()
    tables["raw_orders"] += [
        make_order("alone", customer_id="loyal", restaurant_id="isolated"),
        make_order("from", "2024-01-01", customer_id="passing", restaurant_id="source"),
        make_order("to", "2024-01-02", customer_id="passing", restaurant_id="dead end"),
    ]
    return write_inputs(tmp_path_factory.mktemp("graph"), **tables)


def modularity(zones, orders) -> float:
    zone_by_node = {(row.role, row.id): row.zone_id for row in zones}
    edge_zones = [
        (
            zone_by_node["rider", row["rider_id"]],
            zone_by_node["restaurant", row["restaurant_id"]],
        )
        for row in orders
    ]
    volumes = Counter(zone for pair in edge_zones for zone in pair)
    expected_fraction = sum(
        (volume / 2 / len(edge_zones)) ** 2 for volume in volumes.values()
    )
    return (
        fmean(
            rider_zone == restaurant_zone for rider_zone, restaurant_zone in edge_zones
        )
        - expected_fraction
    )


def test_adjusted_ratings(spark, nothing_is_small, awkward_dir):
    ratings_by_node = defaultdict(list)
    for row in expected_rows("silver_orders", awkward_dir):
        if row["rider_id"] and row["restaurant_id"] and row["customer_rating"]:
            rider = ("rider", row["rider_id"])
            restaurant = ("restaurant", row["restaurant_id"])
            ratings_by_node[rider].append((restaurant, float(row["customer_rating"])))
            ratings_by_node[restaurant].append((rider, float(row["customer_rating"])))
    global_mean = fmean(
        rating for rows in ratings_by_node.values() for _, rating in rows
    )
    effects = defaultdict(float)
    for role in ["restaurant", "rider"] * 10:
        for node, rows in ratings_by_node.items():
            if node[0] == role:
                effects[node] = sum(
                    rating - global_mean - effects[neighbor]
                    for neighbor, rating in rows
                ) / (len(rows) + 5)
    expected = [
        (
            *node,
            len(rows),
            fmean(rating for _, rating in rows),
            global_mean + effects[node],
        )
        for node, rows in ratings_by_node.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.adjusted_ratings(spark, awkward_dir)), expected
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.001", 0.7), ("sf0.1", 0.8)])
def test_zones_meet_minimum_modularity(spark, data_root, scale, least):
    clean_orders = expected_rows("silver_orders", data_root / scale)
    orders = [row for row in clean_orders if row["rider_id"] and row["restaurant_id"]]
    zones = queries.delivery_zones(spark, str(data_root / scale)).collect()
    order_counts = Counter(
        (role, row[f"{role}_id"]) for row in orders for role in ("rider", "restaurant")
    )
    assert_same_rows(
        [row[:3] for row in zones],
        [(*node, count) for node, count in order_counts.items()],
    )
    assert modularity(zones, orders) >= least


def test_zones_are_independent_of_input_partitioning(spark, awkward_dir):
    orders_df = read_clean_orders(spark, awkward_dir)
    zones_df = find_zones(orders_df)
    assert collect_sorted_rows(zones_df) == collect_sorted_rows(
        find_zones(orders_df.repartition(7))
    )
    assert (
        modularity(
            zones_df.collect(),
            orders_df.dropna(subset=["rider_id", "restaurant_id"]).collect(),
        )
        >= 0
    )


def test_complete_bipartite_graph_forms_one_zone(spark):
    orders = [
        make_order(
            rider_id + restaurant_id, rider_id=rider_id, restaurant_id=restaurant_id
        )
        for rider_id in "abc"
        for restaurant_id in "xy"
    ]
    assert (
        find_zones(make_df(spark, ORDERS, orders)).select("zone_id").distinct().count()
        == 1
    )


def test_zone_assignments_are_locally_optimal(spark, data_root):
    orders_df = read_clean_orders(spark, str(data_root / "sf0.01")).dropna(
        subset=["rider_id", "restaurant_id"]
    )
    zone_by_node = {
        (row.role, row.id): row.zone_id for row in find_zones(orders_df).collect()
    }
    edges = [
        (("rider", row.rider_id), ("restaurant", row.restaurant_id))
        for row in orders_df.collect()
    ]
    for directed_edges in (edges, [edge[::-1] for edge in edges]):
        volumes, zone_weights_by_node = Counter(
            zone_by_node[neighbor] for _, neighbor in directed_edges
        ), defaultdict(Counter)
        for node, neighbor in directed_edges:
            zone_weights_by_node[node][zone_by_node[neighbor]] += 1
        for node, weights in zone_weights_by_node.items():
            best_zone = min(
                weights,
                key=lambda zone: (
                    weights.total() * volumes[zone]
                    - weights[zone] * len(directed_edges),
                    zone,
                ),
            )
            assert zone_by_node[node] == best_zone
