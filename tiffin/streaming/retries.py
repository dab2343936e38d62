"""Match cancelled and failed orders to the customer's subsequent retries to identify lost sales."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import time_bucket
from tiffin.incremental.tables import TimePartitionedTable
from tiffin.operators.joins import salted_join
from tiffin.plans.silver import clean_valid_records
from tiffin.settings import CANCELLED, FAILED
from tiffin.sources.scratch import materialize
from tiffin.streaming.job import StreamJob

RETRY_WINDOW = timedelta(minutes=60)

_UNSUCCESSFUL_ORDER_COLUMNS = ("record_id", "order_id", "customer_id", "order_datetime")
_RETRY_COLUMNS = {
    "record_id": "retry_record_id",
    "order_id": "retry_order_id",
    "order_datetime": "retry_datetime",
}
_JOIN_KEYS = ["customer_id", "slot"]


def match_retries(unsuccessful_df: DataFrame, records: DataFrame) -> DataFrame:
    """Join each unsuccessful order to all records of other orders its customer placed in the retry window after it.

    An order with no retry keeps one row with null retry columns. The join keys are customer and time slot, so a record
    is only compared with unsuccessful orders in the same or previous slot. This spreads a high-volume customer across
    slots, and salting handles skew within a slot. A semi join first drops records that cannot match.
    """
    bucketed_df = _add_time_slot(unsuccessful_df)
    exploded_df = (
        _explode_candidate_slots(records)
        .select(*_JOIN_KEYS, *_RETRY_COLUMNS)
        .withColumnsRenamed(_RETRY_COLUMNS)
    )
    candidates = salted_join(
        exploded_df, bucketed_df.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi"
    )
    order_ts = F.col("order_datetime")
    retry_ts = F.col("retry_datetime")
    is_retry = (
        F.expr("order_id != retry_order_id")
        & (retry_ts > order_ts)
        & (retry_ts <= order_ts + F.lit(RETRY_WINDOW))
    )
    matched_df = salted_join(bucketed_df, candidates, _JOIN_KEYS, also=is_retry)
    return matched_df.select(*_UNSUCCESSFUL_ORDER_COLUMNS, *_RETRY_COLUMNS.values())


class RetryMatches(StreamJob):
    """Maintains a table of unsuccessful orders and their retries, which may arrive out of order or arbitrarily late."""

    name = "retry_matches"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state_table = TimePartitionedTable(
            self.warehouse, "state", self.name, "order_datetime"
        )
        records = clean_valid_records(batch, self.rules()).dropna(
            subset=["order_id", "customer_id"]
        )
        is_unsuccessful = (
            F.col("delivery_status").isin(CANCELLED, FAILED).alias("is_setback")
        )
        spans = state_table.insert_new(
            records.select(*_UNSUCCESSFUL_ORDER_COLUMNS, is_unsuccessful), "record_id"
        )

        state_df = state_table.read_during(
            [span.widened(2 * RETRY_WINDOW) for span in spans]
        )
        affected_keys = _explode_candidate_slots(records).select(*_JOIN_KEYS).distinct()
        unsuccessful_df = salted_join(
            _add_time_slot(state_df.filter("is_setback")),
            affected_keys,
            _JOIN_KEYS,
            "left_semi",
        )
        affected_df = materialize(unsuccessful_df.select(*_UNSUCCESSFUL_ORDER_COLUMNS))
        self._matches().upsert(
            affected_df.select("record_id", "order_datetime"),
            match_retries(affected_df, state_df),
        )

    def result(self) -> DataFrame:
        return self._matches().read()

    def _matches(self) -> TimePartitionedTable:
        return TimePartitionedTable(self.warehouse, "gold", self.name, "order_datetime")


def _add_time_slot(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "slot", time_bucket(F.col("order_datetime"), RETRY_WINDOW)
    )


def _explode_candidate_slots(records: DataFrame) -> DataFrame:
    """Explode each record into its own and the previous time slot, either of which may hold an order it retries."""
    return _add_time_slot(records).withColumn(
        "slot", F.expr("explode(array(slot - 1, slot))")
    )
