"""Clean incoming records and enrich them with the customer segment, rider tier and restaurant tier."""

from pyspark.sql import DataFrame

from tiffin.incremental.tables import TimePartitionedTable
from tiffin.operators.joins import look_up, salted_join
from tiffin.operators.sizes import is_broadcastable
from tiffin.plans import silver
from tiffin.plans.dimensions import DIMENSIONS, Dimension
from tiffin.plans.refresh import get_model_table
from tiffin.schemas import FOREIGN_KEYS
from tiffin.session import run_concurrently
from tiffin.streaming.job import StreamJob

_RECORD_METADATA_COLUMNS = ("record_id", "arrived_at")
_SELECTED_COLUMNS = (
    *_RECORD_METADATA_COLUMNS,
    "order_id",
    "order_datetime",
    *FOREIGN_KEYS,
    "city",
    "delivery_status",
    "grand_total",
)


class EnrichOrders(StreamJob):
    """Stores each valid record once, enriched with labels from the gold dimensions, and quarantines invalid records.

    Records are deduplicated on ``record_id`` only, so all versions of an order are kept.
    """

    name = "enriched_orders"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rules = self.rules()
        cleaned_df = (
            silver.clean_valid_records(batch, rules)
            .withColumns(silver.derived_columns())
            .selectExpr(*_SELECTED_COLUMNS)
        )
        labels = {
            dimension.key: self._labels(dimension, cleaned_df)
            for dimension in DIMENSIONS.values()
        }
        invalid_df = batch.withColumn(
            "reason", silver.first_validation_error(rules.as_of)
        ).dropna(subset="reason")
        run_concurrently(
            self.warehouse.spark,
            lambda: self._enriched().insert_new(
                cleaned_df, "record_id", lambda new_df: look_up(new_df, labels)
            ),
            lambda: self.quarantine().insert_new(invalid_df, "record_id"),
        )

    def result(self) -> DataFrame:
        return self._enriched().read()

    def quarantine(self) -> TimePartitionedTable:
        """Return the quarantine table, which holds unmodified invalid records with their rejection ``reason``."""
        return TimePartitionedTable(
            self.warehouse, "quarantine", "order_feed", "arrived_at"
        )

    def _labels(self, dimension: Dimension, records: DataFrame) -> DataFrame:
        """Return one label per ID. Large dimensions are first filtered to the IDs in ``records`` to avoid a shuffle."""
        labels = (
            get_model_table(self.warehouse, dimension.name)
            .read()
            .select(dimension.key, dimension.label)
        )
        if not is_broadcastable(labels):
            labels = salted_join(
                labels,
                records.select(dimension.key).distinct(),
                dimension.key,
                "left_semi",
            )
        # The label depends only on the ID, so distinct() leaves one row per ID.
        return labels.distinct()

    def _enriched(self) -> TimePartitionedTable:
        return TimePartitionedTable(self.warehouse, "silver", self.name, "arrived_at")
