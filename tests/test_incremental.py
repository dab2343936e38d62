"""Incremental loads match a full rebuild regardless of load order, reruns or crashes."""

import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from tests.support import make_df, make_order, collect_sorted_rows
from tiffin.incremental.fact_months import load_months, monthly_fact_store
from tiffin.plans.dimensions import CUSTOMER, RESTAURANT, RIDER
from tiffin.plans.refresh import FACT_TABLE, SILVER_TABLE
from tiffin.schemas import ORDERS
from tiffin.settings import FEED_RULES, HISTORY_RULES
from tiffin.sources.warehouse import Table


def list_parquet_files(table) -> set[str]:
    root = Path(urlparse(table.path).path)
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def test_rewrites_only_changed_months_and_keeps_emptied_partition_empty(
    spark, warehouse
):
    fact = monthly_fact_store(warehouse)
    history = [
        make_order("stays", "2024-01-05"),
        make_order("moves", "2024-02-05"),
        make_order("restated", "2024-03-05"),
    ]
    fact.reset(make_df(spark, ORDERS, history), HISTORY_RULES)
    january_files = {
        name
        for name in list_parquet_files(fact.table)
        if name.startswith("order_month=2024-01-01/")
    }

    updates = [
        make_order("stays", "2024-01-04"),
        make_order("moves", "2025-01-05"),
        make_order("restated", "2024-03-05", rider_id="R0"),
    ]
    report = load_months(
        fact, make_df(spark, ORDERS, updates), FEED_RULES, "2025/01 load"
    )
    assert collect_sorted_rows(
        report, "order_month", "rows_before", "rows_after", "rewritten"
    ) == [
        (date(2024, 1, 1), 1, 1, False),
        (date(2024, 2, 1), 1, 0, True),
        (date(2024, 3, 1), 1, 1, True),
        (date(2025, 1, 1), 0, 1, True),
    ]
    files_after_load = list_parquet_files(fact.table)
    assert january_files and january_files <= files_after_load

    assert fact.merge(make_df(spark, ORDERS, updates), FEED_RULES, "again").isEmpty()
    assert list_parquet_files(fact.table) == files_after_load
