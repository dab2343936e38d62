"""Tests that large jobs minimize shuffles and bound task size without changing their results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_meets_specification,
    make_feed_records,
    make_df,
    make_order,
    collect_sorted_rows,
    write_inputs,
)
from tiffin.incremental.fact_months import monthly_fact_store
from tiffin.ml.review import compute_order_signals
from tiffin.named_queries import get_named_queries
from tiffin.operators import sizes
from tiffin.operators.joins import repeated_join
from tiffin.operators.key_filter import KeyFilter
from tiffin.plans.refresh import FACT_TABLE
from tiffin.plans.silver import read_clean_orders
from tiffin.schemas import ORDERS
from tiffin.session import session_settings
from tiffin.settings import HISTORY_RULES
from tiffin.sources.inputs import read_input
from tiffin.sources.partitioning import Partitioning
from tiffin.sources.warehouse import Warehouse


def placed(number: int, **changes) -> dict:
    """Build one order of a skewed dataset: 250 orders a day, with a guest account and a restaurant chain each on 20%."""
    foreign_keys = {
        "customer_id": f"C{number % 301}" if number % 5 else "guest",
        "rider_id": f"R{number % 499}",
        "restaurant_id": f"T{number % 307}" if number % 25 > 4 else "T0",
    }
    return make_order(
        f"O{number:04d}",
        datetime(2024, 5, 1) + timedelta(days=number / 250),
        **foreign_keys | changes,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    edge_case_orders = [
        placed(1),
        placed(2, order_total=900),
        placed(3, customer_id="C4"),
        make_order(None),
        make_order(None, city=None),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("input"),
        raw_orders=[*map(placed, range(1000)), *edge_case_orders],
        order_feed=make_feed_records(
            [
                placed(7, order_total=500, rider_id="R1"),
                placed(1001),
                make_order(None, "2024-06-01"),
            ]
        ),
        raw_customers=[{"customer_id": f"C{number}"} for number in range(301)],
        raw_riders=[{"rider_id": f"R{number}"} for number in range(499)],
        raw_restaurants=[{"restaurant_id": f"T{number}"} for number in range(307)],
        customer_updates=[
            {
                "update_id": 1,
                "changed_at": "2024-07-01",
                "is_deleted": True,
                "customer_id": "C3",
            }
        ],
    )


@pytest.fixture
def most_gathered(monkeypatch, nothing_is_small):
    """Return a function giving the most rows shuffled by one `Partitioning.gathered` call whose input has a given column."""
    shuffles = []
    original_gathered = Partitioning.gathered

    def spy_gathered(partitioning, df):
        if {"grand_total", "facet"} & set(df.columns):
            shuffles.append((df.columns, df.count()))
        return original_gathered(partitioning, df)

    monkeypatch.setattr(Partitioning, "gathered", spy_gathered)
    return lambda column: max(
        row_count for columns, row_count in shuffles if column in columns
    )


@pytest.fixture
def run_in_more_tasks(spark, data_dir, monkeypatch):
    """Return a function that runs a named query on an input large enough to need several tasks.

    It asserts that the shuffle partition count is raised for a write with the given column and restored afterwards.
    """
    conf_key = "spark.sql.shuffle.partitions"
    writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        writes.append((writer._df.columns, int(spark.conf.get(conf_key))))
        original_parquet(writer, *args, **kwargs)

    def run_query(query_name: str, column: str):
        initial_partitions = spark.conf.get(conf_key)
        result_df = get_named_queries()[query_name](spark, data_dir)
        assert max(
            num_partitions for columns, num_partitions in writes if column in columns
        ) > int(initial_partitions)
        assert spark.conf.get(conf_key) == initial_partitions
        return result_df

    monkeypatch.setattr(sizes, "TASK_BYTES", 6000)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return run_query


@pytest.mark.parametrize(
    ("only_repeated", "wanted"), [(False, [None, "a", "b"]), (True, [None, "a"])]
)
def test_key_filter_splits_by_key_without_losing_rows(spark, only_repeated, wanted):
    keys_df = make_df(
        spark, "key string", [(key,) for key in (None, None, "a", "a", "b")]
    )
    df = make_df(spark, "key string", [(key,) for key in (None, *"abcdefg")])
    matched_df, unmatched_df = KeyFilter.of(keys_df, only_repeated).split(df)
    assert collect_sorted_rows(matched_df) == [
        (key,) for key in wanted
    ] and collect_sorted_rows(matched_df.union(unmatched_df)) == collect_sorted_rows(df)


def test_shuffles_only_partitions_spread_across_tasks(spark, most_gathered):
    partitioning = Partitioning("part", "IF(id % 10 = 0, -1, id DIV 100)")
    df = spark.range(0, 1000, 1, 10).selectExpr("id", "1 AS grand_total")
    assert collect_sorted_rows(
        partitioning.gathered_where_scattered(df), "id"
    ) == collect_sorted_rows(df, "id")
    assert most_gathered("grand_total") == 100


def test_window_based_signals_match_skew_safe_join_based_signals(
    spark, tmp_path, capsys
):
    input_dir = write_inputs(tmp_path, **generate_edge_case_tables())
    inputs = read_clean_orders(spark, input_dir), read_input(
        spark, input_dir, "raw_customers"
    )
    window_signals_df = compute_order_signals(*inputs)
    window_signals_df.explain()
    assert capsys.readouterr().out.count("Join") == 2
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            compute_order_signals(*inputs)
        ) == collect_sorted_rows(window_signals_df)


def test_large_iterative_join_does_not_broadcast_state(spark, capsys):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    with session_settings(spark, {conf_key: "500k"}):
        with repeated_join(spark.range(100_000), "id") as join:
            join(spark.range(20_000)).explain()
        assert (
            "Broadcast" not in capsys.readouterr().out
            and spark.conf.get(conf_key) == "500k"
        )


def test_revenue_cube_scales_shuffle_partitions_with_input_size(
    run_in_more_tasks, data_dir
):
    result_df = run_in_more_tasks("revenue_cube", "rollup_level")
    assert_meets_specification(result_df, "revenue_cube", data_dir)


def test_refresh_scales_shuffle_partitions_with_input_size(run_in_more_tasks, data_dir):
    result_df = run_in_more_tasks("resume_refresh", "customer_segment")
    assert_meets_specification(result_df, "resume_refresh", data_dir)


def test_key_checks_scale_shuffle_partitions_with_input_size(
    run_in_more_tasks, data_dir
):
    result_df = run_in_more_tasks("warehouse_tests", "failures")
    assert_meets_specification(result_df, "warehouse_tests", data_dir)


def test_month_overwrite_does_not_shuffle_unchanged_orders(
    spark, data_dir, most_gathered
):
    assert_meets_specification(
        get_named_queries()["replace_fact_months"](spark, data_dir),
        "replace_fact_months",
        data_dir,
    )
    assert most_gathered("grand_total") == 4


def test_colocated_order_ids_are_indexed_without_shuffle(
    spark, tmp_path, monkeypatch, nothing_is_small
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=2)
    shuffled_ids = set()
    original_gathered = Partitioning.gathered

    def spy_gathered(partitioning, df):
        if df.columns == ["order_id", "order_datetime"]:
            shuffled_ids.update(collect_sorted_rows(df, "order_id"))
        return original_gathered(partitioning, df)

    monkeypatch.setattr(Partitioning, "gathered", spy_gathered)
    fact_store = monthly_fact_store(warehouse)
    history = [*map(placed, range(200)), make_order("O0001", "2024-06-01")]
    fact_store.reset(make_df(spark, ORDERS, history).coalesce(2), HISTORY_RULES)
    index_rows = collect_sorted_rows(
        warehouse.table("state", f"{FACT_TABLE}_times").read()
    )
    assert len(index_rows) == 200 and index_rows == collect_sorted_rows(
        fact_store.table.read(), "order_id", "order_datetime"
    )
    assert shuffled_ids == {("O0001",)}
