"""Rider shifts: sessions of activity separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.dates import seconds_between, time_bucket
from tiffin.incremental.tables import Span, TimePartitionedTable
from tiffin.operators.joins import salted_join
from tiffin.operators.rows import union_by_name
from tiffin.operators.sizes import materialize_if_large
from tiffin.plans.silver import clean_valid_records
from tiffin.sources.scratch import materialize
from tiffin.streaming.job import StreamJob

MAX_SHIFT_GAP = timedelta(hours=2)


def sessionize_shifts(
    activity: DataFrame, max_gap: timedelta = MAX_SHIFT_GAP
) -> DataFrame:
    """Group each rider's records into shifts, starting a new shift after any gap longer than ``max_gap``.

    Records are bucketed into intervals of ``max_gap``, so a shift boundary cannot fall within a bucket. The window
    sorts only each bucket's min and max timestamps, so its size is bounded by the time range even for skewed riders.
    """
    bucketed = activity.withColumn(
        "slot", time_bucket(F.col("order_datetime"), max_gap)
    )
    rider_window = Window.partitionBy("rider_id").orderBy("slot")
    exceeds_gap = F.col("first") > F.lag("last").over(rider_window) + F.lit(max_gap)
    bucket_shifts = (
        bucketed.groupBy("rider_id", "slot")
        .agg(
            F.min("order_datetime").alias("first"),
            F.max("order_datetime").alias("last"),
        )
        .withColumn("follows_break", exceeds_gap)
        .select(
            "rider_id",
            "slot",
            F.count_if("follows_break").over(rider_window).alias("shift"),
        )
    )
    return (
        salted_join(bucketed, bucket_shifts, ["rider_id", "slot"], "inner")
        .groupBy("rider_id", "shift")
        .agg(
            F.min("order_datetime").alias("shift_start"),
            F.max("order_datetime").alias("shift_end"),
            F.count("*").alias("records"),
            F.count_distinct("order_id").alias("orders"),
        )
        .drop("shift")
    )


class RiderShifts(StreamJob):
    """Maintain the shifts table. Every version of an order counts as activity, and a late record can merge two shifts.

    Only shifts affected by a batch are recomputed. The table is partitioned by shift end and tracks the maximum shift
    duration, so affected shifts can be found without scanning all later partitions.
    """

    name = "rider_shifts"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log, shifts = self._log(), self._shifts()
        records = clean_valid_records(batch, self.rules()).dropna(subset="rider_id")
        spans = log.insert_new(
            records.select("record_id", "rider_id", "order_id", "order_datetime"),
            "record_id",
        )
        if not shifts.exists():
            initial_shifts = materialize(sessionize_shifts(log.read()))
            shifts.reset(
                initial_shifts, longest_seconds=_get_max_shift_seconds(initial_shifts)
            )
        elif spans:
            self._cut_afresh(materialize(self._reopened(records, spans)))

    def result(self) -> DataFrame:
        return self._shifts().read()

    def _reopened(self, records: DataFrame, spans: list[Span]) -> DataFrame:
        """Return ``since`` and ``until`` bounds per rider and period, covering new records and affected shifts."""
        shifts = self._shifts()
        group_keys = ["rider_id", "period"]
        max_gap = F.lit(MAX_SHIFT_GAP)
        batch_bounds = (
            self._log()
            .partitioning.labelled(records)
            .groupBy(*group_keys)
            .agg(*_aggregate_time_bounds("order_datetime", "order_datetime"))
        )
        search_margin = MAX_SHIFT_GAP + timedelta(
            seconds=shifts.properties["longest_seconds"]
        )
        candidates = shifts.read_during(
            [span.widened(search_margin) for span in spans]
        ).join(batch_bounds, "rider_id")
        affected = candidates.filter(
            F.col("shift_end") + max_gap >= F.col("since")
        ).filter(F.col("shift_start") <= F.col("until") + max_gap)
        bounds = union_by_name(
            [
                batch_bounds,
                affected.selectExpr(
                    *group_keys, "shift_start AS since", "shift_end AS until"
                ),
            ]
        )
        return bounds.groupBy(*group_keys).agg(
            *_aggregate_time_bounds("since", "until")
        )

    def _cut_afresh(self, affected_ranges: DataFrame) -> None:
        """Recompute affected shifts. Each ends at a logged record, so the periods read from the log cover them all."""
        log = self._log()
        shifts = self._shifts()
        bounds = affected_ranges.drop("period")
        spans = [
            Span(*endpoints)
            for _, *endpoints in affected_ranges.groupBy("period")
            .agg(*_aggregate_time_bounds("since", "until"))
            .collect()
        ]
        partitions = log.partitions_during(spans)
        is_in_range, is_stale = (
            F.expr(f"{time_col} BETWEEN since AND until")
            for time_col in ("order_datetime", "shift_end")
        )
        activity = salted_join(
            log.read_during(spans), bounds, "rider_id", "left_semi", also=is_in_range
        )
        recomputed = materialize(sessionize_shifts(materialize_if_large(activity)))
        unchanged = salted_join(
            shifts.read(partitions), bounds, "rider_id", "left_anti", also=is_stale
        )
        max_shift_seconds = max(
            shifts.properties["longest_seconds"], _get_max_shift_seconds(recomputed)
        )
        shifts.replace_partitions(
            union_by_name([unchanged, recomputed]),
            partitions,
            longest_seconds=max_shift_seconds,
        )

    def _log(self) -> TimePartitionedTable:
        return TimePartitionedTable(
            self.warehouse, "state", self.name, "order_datetime"
        )

    def _shifts(self) -> TimePartitionedTable:
        return TimePartitionedTable(
            self.warehouse, "gold", self.name, "shift_end", like=self._log()
        )


def _aggregate_time_bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("since"), F.max(end_col).alias("until")]


def _get_max_shift_seconds(shifts: DataFrame) -> int:
    return int(
        shifts.agg(
            F.max(F.ceil(seconds_between(F.col("shift_start"), F.col("shift_end"))))
        ).first()[0]
        or 0
    )
