"""Tests for publishing tables, refreshing the warehouse and resuming interrupted refreshes."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    killed_while_swapping,
    make_order,
    collect_sorted_rows,
    write_inputs,
)
from tiffin.plans import refresh
from tiffin.plans.queries import dim_customer
from tiffin.settings import HISTORY_RULES, CleaningRules
from tiffin.sources.partitioning import Partitioning
from tiffin.sources.scratch import materialize, new_scratch_path, scratch_scope
from tiffin.sources.warehouse import Warehouse

PARITY_PARTITIONING = Partitioning("parity", "id % 2")


@pytest.fixture
def data_dir(tmp_path):
    orders = [
        make_order("O1", "2024-05-06"),
        make_order("O2", "2024-12-24", city="Davao"),
    ]
    return write_inputs(
        tmp_path / "input", raw_orders=orders, raw_customers=[{"customer_id": "C1"}]
    )


def test_failed_rebuild_preserves_existing_table(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    table.replace(spark.range(5))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(0, 100, 1, 4).selectExpr(
                "IF(id = 99, raise_error('lost'), id) AS id"
            )
        )
    assert table.read().count() == warehouse.published("gold", "numbers").count() == 5


def test_table_can_be_rebuilt_from_itself(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    table.replace(spark.range(1))
    for _ in range(3):
        table.replace(table.read().withColumn("id", F.col("id") + 1))
    assert collect_sorted_rows(warehouse.published("gold", "numbers")) == [(3,)]


def test_view_reflects_data_and_schema_changes(spark, warehouse):
    table = warehouse.table("raw", "numbers")
    table.replace(spark.range(1))
    warehouse.publish_view("bronze", "numbers", table)
    assert collect_sorted_rows(warehouse.published("bronze", "numbers")) == [(0,)]
    table.replace(spark.range(7, 8).withColumn("note", F.lit("new")))
    assert collect_sorted_rows(warehouse.published("bronze", "numbers")) == [(7, "new")]


def test_replace_partitions_clears_targets_without_new_rows_and_rejects_rows_outside_targets(
    spark, warehouse
):
    table = warehouse.table("gold", "numbers")
    table.replace(spark.range(4), PARITY_PARTITIONING)
    with pytest.raises(Exception, match="outside the partitions"):
        table.replace_partitions(spark.range(10, 12), [0])
    table.replace_partitions(spark.range(10, 11), [0, 1])
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(warehouse.published("gold", "numbers"), "id")
        == [(10,)]
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, warehouse
):
    table = warehouse.table("gold", "numbers")
    table.replace(spark.range(2), PARITY_PARTITIONING)
    for even_id in (2, 4, 6):
        table.append(spark.range(even_id, even_id + 1), [0])
    odd_partition_files = table.read([1]).inputFiles()
    assert [
        stored_table.compact(fewest_files=4)
        for stored_table in warehouse.stored_tables("gold")
    ] == [["0"]]
    assert (
        len(table.read([0]).inputFiles()) == 1
        and table.read([1]).inputFiles() == odd_partition_files
    )
    assert collect_sorted_rows(warehouse.published("gold", "numbers"), "id") == [
        (0,),
        (1,),
        (2,),
        (4,),
        (6,),
    ]


def test_writes_are_visible_to_catalog_and_other_table_handles(spark, warehouse):
    writer = warehouse.table("gold", "numbers")
    reader = warehouse.table("gold", "numbers")
    assert not reader.exists()
    for row_id in (2, 4, 6):
        writer.replace(spark.range(row_id, row_id + 1), PARITY_PARTITIONING)
        assert (
            collect_sorted_rows(reader.read())
            == collect_sorted_rows(warehouse.published("gold", "numbers"), "id")
            == [(row_id,)]
        )
    writer.append(spark.range(7, 9), [0, 1])
    assert (
        collect_sorted_rows(reader.read())
        == collect_sorted_rows(warehouse.published("gold", "numbers"), "id")
        == [(6,), (7,), (8,)]
    )


def test_replace_rejects_table_not_owned_by_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), prefix="shared_")
    warehouse.create_namespace("gold")
    spark.range(3).write.saveAsTable("shared_gold.theirs")
    with pytest.raises(ValueError, match="someone else"):
        warehouse.table("gold", "theirs").replace(spark.range(1))
    assert spark.table("shared_gold.theirs").count() == 3
    warehouse.table("gold", "ours").replace(spark.range(2))
    assert spark.table("shared_gold.ours").count() == 2


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="name"):
        warehouse.table("gold", "../elsewhere")


def test_refresh_is_idempotent_and_does_not_modify_input(warehouse, data_dir):
    input_contents = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    refresh.refresh(warehouse, HISTORY_RULES, data_dir)
    initial_inventory = collect_sorted_rows(refresh.build_inventory(warehouse))
    refresh.refresh(warehouse, HISTORY_RULES, data_dir)
    assert collect_sorted_rows(refresh.build_inventory(warehouse)) == initial_inventory
    assert {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    } == input_contents


def test_resume_builds_only_pending_tables_with_interrupted_run_settings(
    spark, warehouse, data_dir
):
    refresh.refresh(warehouse, CleaningRules(datetime(2024, 6, 1)), data_dir)
    refresh.RefreshRun.start(
        warehouse, CleaningRules(datetime(2025, 1, 1), ("Davao",))
    ).build([refresh.FACT_TABLE])
    fact_path = refresh.get_model_table(warehouse, refresh.FACT_TABLE).path
    columns = ("total_orders", "most_ordered_from_city")
    assert collect_sorted_rows(
        warehouse.published("gold", "dim_customer"), *columns
    ) == [(1, "Cebu")]

    # A different prefix simulates a new session with an empty catalog.
    reopened = Warehouse(spark, warehouse.location, prefix="restarted_")
    assert refresh.resume(reopened) == ["dim_customer", "dim_rider", "dim_restaurant"]
    assert collect_sorted_rows(
        reopened.published("gold", "dim_customer"), *columns
    ) == [(2, "Davao")]
    assert reopened.published("gold", refresh.FACT_TABLE).count() == 2
    assert refresh.get_model_table(reopened, refresh.FACT_TABLE).path == fact_path
    assert refresh.resume(reopened) == []


def test_scratch_data_uses_shared_directory_and_is_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists()
    assert (
        scratch_file.parent.parent
        == Path(urlparse(new_scratch_path(spark, "other")).path).parent
    )
    assert not scratch_file.parent.exists()
    assert outer_scope_df.count() == 3


def test_partition_swap_recovers_from_crash_between_delete_and_rename(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("gold", "numbers")
    table.replace(spark.range(4), PARITY_PARTITIONING)
    with killed_while_swapping(monkeypatch, "numbers"):
        table.replace_partitions(
            table.read([0]).union(spark.range(10, 11)), [0], load="second"
        )
    reopened = warehouse.table("gold", "numbers")
    assert collect_sorted_rows(reopened.read()) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (10,),
    ] and reopened.properties == {"load": "second"}
    reopened.append(spark.range(12, 13), [0])
    assert collect_sorted_rows(warehouse.published("gold", "numbers"), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (10,),
        (12,),
    ]


def test_append_excludes_uncommitted_files_from_failed_append(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    table.replace(spark.range(2), PARITY_PARTITIONING)
    spark.range(98, 99).write.parquet(
        f"{table.path}/_temporary/0/task_20250101_0001_m_000000/parity=0"
    )
    table.append(spark.range(2, 3), [0])
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_named_query_does_not_overwrite_warehouse_catalog_entries(
    spark, warehouse, data_dir, data_root
):
    refresh.refresh(warehouse, HISTORY_RULES, data_dir)
    assert dim_customer(spark, str(data_root / "sf0.001")).count() > 1
    assert collect_sorted_rows(spark.table("gold.dim_customer"), "customer_id") == [
        ("C1",)
    ]


def test_new_table_partitioning_depends_on_target_rows_per_partition(spark, tmp_path):
    df = spark.range(2400).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id) * 6) AS at"
    )
    warehouses = [
        Warehouse(spark, str(tmp_path), partition_rows=size)
        for size in (100, 1000, 10_000)
    ]
    assert [warehouse.by_time("at", df).grain for warehouse in warehouses] == [
        "hour",
        "day",
        "month",
    ]
    bucket_dfs = (
        warehouse.by_key(["id"], df).labelled(df).select("bucket")
        for warehouse in warehouses
    )
    assert [bucket_df.distinct().count() for bucket_df in bucket_dfs] == [25, 3, 1]
