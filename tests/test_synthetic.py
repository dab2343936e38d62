"""Tests that synthetic data has the expected distributions and is deterministic for a given seed."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import expected_rows, make_df, collect_sorted_rows
from tiffin.plans.silver import clean_orders
from tiffin.schemas import ORDERS, RAW_TABLES
from tiffin.settings import HISTORY_RULES, SERVICE_CITIES
from tiffin.sources.inputs import read_raw_tables
from tiffin.synthetic import masters, orders, queries
from tiffin.synthetic.dataset import DEFAULT_SIZES, generate_raw_tables
from tiffin.synthetic.defects import inject_defects

AS_OF = HISTORY_RULES.as_of


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark):
    tables = generate_edge_case_tables()
    return {
        name: make_df(spark, schema, tables[name])
        for name, schema in RAW_TABLES.items()
    }


def assert_matches_distribution(values, weights) -> None:
    """Assert each count is within about five standard deviations of that implied by its weight (or repeat count)."""
    counts = Counter(values)
    weights = Counter(weights)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        probability = weight / weights.total()
        expected = counts.total() * probability
        assert (
            abs(counts[value] - expected)
            <= 5 * math.sqrt(expected * (1 - probability)) + 3
        ), value


def get_year_month_per_day(start: date, end: date) -> list[tuple[int, int]]:
    return [
        (start + timedelta(offset)).timetuple()[:2]
        for offset in range((end - start).days + 1)
    ]


def test_generate_customers(spark, data_dir):
    rows = queries.generate_customers(spark, data_dir).collect()
    assert sorted(row.customer_id for row in rows) == [
        f"C{number:04d}" for number in range(1, 4021)
    ]
    assert (
        all(all(row) for row in rows)
        and len({row.customer_name for row in rows}) > 4000
    )
    assert_matches_distribution((row.city for row in rows), SERVICE_CITIES)
    signup_dates = [row.signup_date for row in rows]
    assert (min(signup_dates), max(signup_dates)) == (
        date(2022, 1, 1),
        date(2024, 1, 1),
    )
    assert_matches_distribution(
        (day.timetuple()[:2] for day in signup_dates),
        get_year_month_per_day(min(signup_dates), max(signup_dates)),
    )


def test_riders_have_untruncated_ids_and_independent_columns(spark):
    rows = masters.riders(spark, 12_000, seed=42).collect()
    assert [row.rider_id for row in rows] == [
        f"R{number:03d}" for number in range(1, 12_001)
    ]
    assert_matches_distribution(
        ((row.city, row.vehicle) for row in rows),
        product(SERVICE_CITIES, masters.VEHICLES),
    )
    assert (
        rows[:50]
        == masters.riders(spark, 50, seed=42).collect()
        != masters.riders(spark, 50, seed=43).collect()
    )


def test_generate_restaurants(spark, data_dir):
    rows = queries.generate_restaurants(spark, data_dir).collect()
    assert_matches_distribution(
        (row.restaurant_name.split()[-1] for row in rows),
        masters.RESTAURANT_NAME_SUFFIXES,
    )
    assert_matches_distribution(
        ((row.cuisine_type, row.city) for row in rows),
        product(masters.CUISINES, SERVICE_CITIES),
    )


def test_generate_orders(spark, data_dir):
    rows = queries.generate_orders(spark, data_dir).collect()
    assert sorted(row.order_id for row in rows) == [
        f"ORD{number:06d}" for number in range(1, 30_001)
    ]
    month_weights = get_year_month_per_day(date(2024, 1, 1), date(2024, 12, 31))
    assert_matches_distribution(
        (row.order_datetime.timetuple()[:2] for row in rows), month_weights
    )
    assert_matches_distribution(
        ((row.item_count, row.delivery_fee) for row in rows),
        product(range(1, 9), range(29, 80, 10)),
    )
    assert_matches_distribution(
        (row.payment_method for row in rows), orders.PAYMENT_METHODS
    )
    assert_matches_distribution(
        (row.delivery_status for row in rows), orders.STATUS_PERCENTS
    )
    rating_weights = {None: 20, 10: 1, **dict.fromkeys(range(11, 50), 2), 50: 1}
    assert_matches_distribution(
        (row.customer_rating and row.customer_rating * 10 for row in rows),
        rating_weights,
    )
    assert all(80 <= row.order_total <= 1500 for row in rows)
    customer_cities = set(
        collect_sorted_rows(
            read_raw_tables(spark, data_dir)["raw_customers"], "customer_id", "city"
        )
    )
    assert {(row.customer_id, row.city) for row in rows} <= customer_cities


def test_orders_sample_master_rows_uniformly_regardless_of_partitioning(
    awkward, nothing_is_small
):
    _, *master_dfs = awkward.values()
    orders_df = orders.orders(20_000, *master_dfs, 42, AS_OF)
    assert collect_sorted_rows(orders_df) == collect_sorted_rows(
        orders.orders(20_000, *(df.repartition(5) for df in master_dfs), 42, AS_OF)
    )
    for master_df, copied_cols in zip(
        master_dfs,
        (["customer_id", "city"], ["rider_id"], ["restaurant_id", "cuisine_type"]),
    ):
        assert_matches_distribution(
            collect_sorted_rows(orders_df, *copied_cols),
            collect_sorted_rows(master_df.dropna(subset=copied_cols[0]), *copied_cols),
        )


def test_order_generation_fails_when_master_has_only_null_ids(awkward):
    _, customers_df, riders_df, restaurants_df = awkward.values()
    with pytest.raises(ValueError, match="no row with an id"):
        orders.orders(
            1,
            customers_df,
            riders_df.filter("rider_id IS NULL"),
            restaurants_df,
            42,
            AS_OF,
        )


def test_each_defect_changes_only_its_target_column(spark, data_dir):
    originals = {
        row["order_id"]: row for row in expected_rows("silver_orders", data_dir)
    }
    defect_checks = {
        "null_customer": ("customer_id", lambda new, old: new is None),
        "null_rider": ("rider_id", lambda new, old: new is None),
        "negative_order_total": ("order_total", lambda new, old: -500 <= new <= -80),
        "zero_item_count": ("item_count", lambda new, old: new == 0),
        "invalid_city": ("city", lambda new, old: new == "XYZ"),
        "future_datetime": (
            "order_datetime",
            lambda new, old: (new - AS_OF) / timedelta(days=1) in range(1, 61),
        ),
        "duplicate_order": ("order_id", lambda new, old: new == "ORD000001"),
        "negative_delivery_fee": ("delivery_fee", lambda new, old: new == -old),
    }
    rows = queries.inject_errors(spark, data_dir).collect()
    assert len(rows) == len(originals)
    assert_matches_distribution(
        (row.defect for row in rows), {None: 92, **dict.fromkeys(defect_checks, 1)}
    )
    for row in rows:
        original, (corrupted_col, is_expected) = originals[
            row.source_order_id
        ], defect_checks.get(row.defect, (None, None))
        assert all(
            row[name] == original[name]
            for name in ORDERS.names
            if name != corrupted_col
        )
        assert corrupted_col is None or is_expected(
            row[corrupted_col], original[corrupted_col]
        )


def test_cleaning_drops_or_repairs_every_defect_and_preserves_valid_values(spark):
    sizes = {**DEFAULT_SIZES, "raw_orders": 3000}
    valid_df = generate_raw_tables(spark, sizes, 42, AS_OF, defect_rate=0)["raw_orders"]
    corrupted_df = inject_defects(valid_df, 42, AS_OF)
    cleaned_by_id = {
        row.order_id: row for row in clean_orders(corrupted_df, HISTORY_RULES).collect()
    }
    repairs = {
        None: {},
        "negative_order_total": {"order_total": 0},
        "negative_delivery_fee": {"delivery_fee": 0},
        "zero_item_count": {"item_count": 1},
        "invalid_city": {"city": "Unknown"},
    }
    cleaned_by_id.pop("ORD000001")
    retained_rows = [
        row
        for row in corrupted_df.collect()
        if row.defect in repairs and row.order_id != "ORD000001"
    ]
    assert {row.defect for row in retained_rows} == set(repairs) and len(
        cleaned_by_id
    ) == len(retained_rows)
    for row in retained_rows:
        assert all(
            cleaned_by_id[row.order_id][name]
            == repairs[row.defect].get(name, row[name])
            for name in ORDERS.names
        )


def test_defects_depend_on_seed_but_not_partitioning(awkward):
    cleaned_df = clean_orders(awkward["raw_orders"], HISTORY_RULES)
    corrupted_rows = collect_sorted_rows(inject_defects(cleaned_df, 1, AS_OF))
    assert (
        collect_sorted_rows(inject_defects(cleaned_df.repartition(7), 1, AS_OF))
        == corrupted_rows
    )
    assert collect_sorted_rows(inject_defects(cleaned_df, 2, AS_OF)) != corrupted_rows
