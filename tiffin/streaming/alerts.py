"""Data quality alerts on the invalid record rate over a 24-hour sliding window of arrival time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import time_bucket_start
from tiffin.functions.measures import safe_divide
from tiffin.incremental.tables import TimePartitionedTable
from tiffin.plans.silver import has_all_keys, is_placed_as_of
from tiffin.streaming.job import StreamJob

WINDOW_HOURS = 24
SLIDE_HOURS = 6

# A window raises an alert if it has at least this many records and more than this percentage of them are invalid.
ALERT_COUNT_THRESHOLD = 10
ALERT_PERCENT_THRESHOLD = 10


def compute_window_alerts(flagged_df: DataFrame) -> DataFrame:
    """Aggregate the ``missing_key`` and ``bad_time`` flags into one row per sliding window of ``arrived_at``.

    Records are pre-aggregated per slide interval, so only the counts are replicated across overlapping windows.
    """
    counts = {
        "records": F.count("*"),
        "missing_key": F.count_if("missing_key"),
        "bad_time": F.count_if("bad_time"),
        "rejected": F.count_if(F.col("missing_key") | F.col("bad_time")),
    }
    slide_start = time_bucket_start(
        F.col("arrived_at"), timedelta(hours=SLIDE_HOURS)
    ).alias("arrived_at")
    slide_counts = flagged_df.groupBy(slide_start).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    records = F.col("records")
    rejected = F.col("rejected")
    return (
        _assign_sliding_windows(slide_counts)
        .groupBy("window_start", "window_end")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("rejected_share", safe_divide(rejected, records))
        .withColumn(
            "is_alert",
            (records >= ALERT_COUNT_THRESHOLD)
            & (rejected * 100 > records * ALERT_PERCENT_THRESHOLD),
        )
    )


class QualityAlerts(StreamJob):
    """Maintains counts of records with a missing key or invalid order time per sliding window of arrival time."""

    name = "quality_alerts"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state_table = TimePartitionedTable(
            self.warehouse, "state", self.name, "arrived_at"
        )
        error_flags = {
            "missing_key": ~has_all_keys(),
            "bad_time": ~is_placed_as_of(self.rules().as_of),
        }
        spans = state_table.insert_new(
            batch.withColumns(error_flags).select(
                "record_id", "arrived_at", *error_flags
            ),
            "record_id",
        )

        state_df = state_table.read_during(
            [span.widened(timedelta(hours=WINDOW_HOURS)) for span in spans]
        )
        affected_windows = (
            _assign_sliding_windows(batch.select("arrived_at"))
            .select("window_start")
            .distinct()
        )
        self._windows().upsert(
            affected_windows,
            compute_window_alerts(state_df).join(
                affected_windows, "window_start", "left_semi"
            ),
        )

    def result(self) -> DataFrame:
        return self._windows().read()

    def _windows(self) -> TimePartitionedTable:
        return TimePartitionedTable(self.warehouse, "audit", self.name, "window_start")


def _assign_sliding_windows(df: DataFrame) -> DataFrame:
    window = F.window("arrived_at", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    return df.select("*", window).selectExpr(
        "*", "window.start AS window_start", "window.end AS window_end"
    )
