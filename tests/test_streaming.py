"""Streaming jobs match their specifications regardless of micro-batch boundaries or failures."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import make_feed_records, make_df, make_order, collect_sorted_rows
from tiffin.plans.refresh import refresh
from tiffin.schemas import ORDER_FEED
from tiffin.settings import FEED_RULES
from tiffin.sources.warehouse import Warehouse
from tiffin.streaming.retries import RetryMatches
from tiffin.streaming.shifts import RiderShifts


def fail_after_writing(job, input_dir, monkeypatch):
    """Fail the query after the next batch writes to the tables, so that Spark replays the batch."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("lost before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before the checkpoint"
    ):
        patch.setattr(job, "apply", apply_and_fail)
        job.catch_up(job.watch(str(input_dir)))


def test_late_record_merges_two_shifts_across_partitions(spark, warehouse):
    job = RiderShifts(warehouse, FEED_RULES)
    times = [
        "2024-12-31 09:00",
        "2024-12-31 21:00",
        "2024-12-31 22:00",
        "2025-01-01 02:00",
    ]
    job.apply(
        make_df(
            spark,
            ORDER_FEED,
            make_feed_records(make_order("O1", time) for time in times),
        ),
        0,
    )
    assert job.result().count() == 3
    job.apply(
        make_df(
            spark,
            ORDER_FEED,
            make_feed_records([make_order("O2", "2025-01-01 00:00")], first_id=9),
        ),
        1,
    )
    assert collect_sorted_rows(job.result()) == [
        ("R1", datetime(2024, 12, 31, 9), datetime(2024, 12, 31, 9), 1, 1),
        ("R1", datetime(2024, 12, 31, 21), datetime(2025, 1, 1, 2), 4, 2),
    ]


def test_retry_in_later_batch_replaces_unmatched_row(spark, warehouse):
    job = RetryMatches(warehouse, FEED_RULES)
    job.apply(
        make_df(
            spark,
            ORDER_FEED,
            make_feed_records(
                [make_order("O1", "2024-12-31 23:30", delivery_status="Cancelled")]
            ),
        ),
        0,
    )
    assert collect_sorted_rows(job.result(), "order_id", "retry_order_id") == [
        ("O1", None)
    ]
    next_batch = [
        make_order("O2", "2025-01-01 00:30"),
        make_order("O3", "2025-01-01 00:30:00.000001"),
        make_order("O1", "2025-01-01"),
    ]
    job.apply(make_df(spark, ORDER_FEED, make_feed_records(next_batch, first_id=2)), 1)
    assert collect_sorted_rows(job.result(), "order_id", "retry_order_id") == [
        ("O1", "O2")
    ]


def test_late_record_updates_multi_day_shift_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    job = RiderShifts(Warehouse(spark, str(tmp_path), "day"), FEED_RULES)
    long_shift_orders = [
        make_order(
            "long", datetime(2024, 12, 1) + timedelta(hours=2 * n), rider_id="R2"
        )
        for n in range(40)
    ]
    daily_orders = [
        make_order("short", datetime(2024, 12, day, 12)) for day in range(1, 20)
    ]
    job.apply(
        make_df(spark, ORDER_FEED, make_feed_records(long_shift_orders + daily_orders)),
        0,
    )
    unaffected_files = {
        path for path in job.result().inputFiles() if "period=2024-12-1" in path
    }

    next_batch = [
        make_order("late", "2024-12-01 01:00", rider_id="R2"),
        make_order("new", "2024-12-20 12:00"),
    ]
    job.apply(
        make_df(spark, ORDER_FEED, make_feed_records(next_batch, first_id=100)), 1
    )
    assert (
        len(unaffected_files) == 10
        and unaffected_files <= set(job.result().inputFiles())
        and job.result().count() == 21
    )
    assert collect_sorted_rows(
        job.result().filter("rider_id = 'R2'"), "records", "orders"
    ) == [(41, 2)]
