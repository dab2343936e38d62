"""Upserts into partitioned tables, and a write-ahead log for crash recovery."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.functions.dates import wall_clock
from tiffin.operators.joins import salted_join
from tiffin.operators.key_filter import KeyFilter
from tiffin.operators.sizes import is_broadcastable
from tiffin.sources.files import Folder, JsonLog
from tiffin.sources.partitioning import Partitioning, partition_by_period
from tiffin.sources.scratch import scratch_scope
from tiffin.sources.warehouse import Table, Warehouse

# Chooses the partitioning of a new table from a representative DataFrame.
Layout = Callable[[DataFrame], Partitioning]


class IncrementalTable(Table):
    """A partitioned table that is created on first write and updated incrementally."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str, layout: Layout):
        super().__init__(warehouse, layer, name)
        self._layout = layout

    def reset(
        self, df: DataFrame, sized_by: DataFrame | None = None, **properties
    ) -> None:
        """Overwrite the table. If ``df`` is expensive to compute, pass a cheaper ``sized_by`` for partition sizing."""
        self.replace(
            df, self._layout(df if sized_by is None else sized_by), **properties
        )

    def reset_from_scan(
        self,
        scan: DataFrame,
        extra_rows: DataFrame | None = None,
        sized_by: DataFrame | None = None,
        **properties,
    ) -> None:
        """Like :meth:`reset`, but from a scan that may already be clustered by partition, plus any ``extra_rows``."""
        partitioning = self._layout(scan if sized_by is None else sized_by)
        clustered = partitioning.gathered_where_scattered(scan)
        if extra_rows is not None:
            clustered = clustered.unionByName(partitioning.gathered(extra_rows))
        self.replace(
            clustered.select(scan.columns), partitioning, gather=False, **properties
        )

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read only the partitions that ``keys`` map to."""
        return (
            self.read(self.partitions_of(keys))
            if len(self.partitions()) > 1
            else self.read()
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence, gather: bool = True, **properties
    ) -> None:
        """Overwrite the given partitions with ``df``, creating the table if needed."""
        if not self.exists():
            self.reset(df, **properties)
        else:
            super().replace_partitions(df, partitions, gather, **properties)

    def upsert(self, keys: DataFrame, updates: DataFrame) -> None:
        """Replace the rows matching ``keys`` with ``updates``, rewriting only the affected partitions.

        ``keys`` must have the table's key columns, including the one it is partitioned on, and cover every row in
        ``updates``. Keys with no row in ``updates`` are deleted. Unchanged rows are rewritten without a shuffle,
        except for the key filter's false positives when ``keys`` is too large to broadcast.
        """
        if not self.exists():
            self.reset(updates)
        elif partitions := self.partitions_of(keys):
            anti_join_keys = partial(
                salted_join,
                table=keys,
                keys=keys.columns,
                how="left_anti",
                null_safe=True,
            )
            with scratch_scope():
                if is_broadcastable(keys):
                    unchanged, to_shuffle = (
                        anti_join_keys(self.read(partitions)),
                        updates,
                    )
                else:
                    possible_matches, unchanged = KeyFilter.of(keys).split(
                        self.read(partitions)
                    )
                    to_shuffle = anti_join_keys(possible_matches).unionByName(updates)
                merged = self.partitioning.labelled(unchanged).unionByName(
                    self.partitioning.gathered(to_shuffle)
                )
                self.replace_partitions(merged, partitions, gather=False)


class LookupTable(IncrementalTable):
    """A table in the ``state`` layer that loads append to and use for key lookups.

    Its owner compacts and repartitions it whenever it has grown fourfold, at a constant amortised cost per row. The
    table can therefore start empty.
    """

    def __init__(self, warehouse: Warehouse, name: str, layout: Layout):
        super().__init__(warehouse, "state", name, layout)

    def replace(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        gather: bool = True,
        **properties,
    ) -> DataFrame:
        stored = super().replace(df, partitioning, gather, **properties)
        self.note(sized_at_bytes=Folder(self.spark, self.path).total_bytes())
        return stored

    def register(self, changed_partitions: Sequence = ()) -> None:
        """Skip catalog registration to avoid listing partitions, since only the table's owner reads it."""

    def is_outgrown(self) -> bool:
        """Return whether the table is due for compaction. Assumes at least one byte per row when sizing a partition."""
        max_bytes = 4 * max(
            self.properties.get("sized_at_bytes", 0), self._warehouse.partition_rows
        )
        return Folder(self.spark, self.path).total_bytes() > max_bytes


class Span(NamedTuple):
    """A time range with inclusive bounds."""

    first: datetime
    last: datetime = datetime.max

    def widened(self, margin: timedelta) -> "Span":
        """Return the span extended by ``margin`` at both ends, clamped to the ``datetime`` range."""
        return Span(
            max(self.first, datetime.min + margin) - margin,
            min(self.last, datetime.max - margin) + margin,
        )

    def overlaps(self, period: str) -> bool:
        """Return whether the span overlaps the month, day or hour partition named ``period``."""
        return (
            self.first.isoformat("-")[: len(period)]
            <= period
            <= self.last.isoformat("-")
        )


class TimePartitionedTable(IncrementalTable):
    """A table partitioned by the month, day or hour of a non-null ``time_column``.

    For a table derived partition by partition from another, pass the source as ``like`` to use the same granularity.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        time_column: str,
        like: Table | None = None,
    ):
        def choose_layout(df: DataFrame) -> Partitioning:
            return (
                partition_by_period(time_column, like.partitioning.grain)
                if like
                else warehouse.by_time(time_column, df)
            )

        super().__init__(warehouse, layer, name, choose_layout)
        self.time_column = time_column

    def spans_of(self, df: DataFrame) -> dict[str, Span]:
        """Return the time range that ``df`` covers in each of its target partitions."""
        by_partition = df.groupBy(F.expr(self.partitioning.expression))
        bounds = by_partition.agg(
            F.min(self.time_column), F.max(self.time_column)
        ).collect()
        return {name: Span(start, end) for name, start, end in sorted(bounds)}

    def partitions_during(self, spans: Sequence[Span]) -> list[str]:
        """List the existing partitions that overlap any of the spans."""
        return [
            name
            for name in self.partitions()
            if any(span.overlaps(name) for span in spans)
        ]

    def read_during(self, spans: Sequence[Span]) -> DataFrame:
        """Read a superset of the rows within ``spans``, pruning partitions that overlap none of them."""
        df = self.read(self.partitions_during(spans))
        if not spans:
            return df
        start = min(span.first for span in spans)
        end = max(span.last for span in spans)
        return df.filter(
            F.col(self.time_column).between(wall_clock(start), wall_clock(end))
        )

    def insert_new(
        self,
        df: DataFrame,
        key: str,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> list[Span]:
        """Deduplicate on ``key``, append the rows that aren't stored yet, and return the spans that ``df`` covers.

        Rows with the same key must be exact duplicates. Duplicates share a timestamp, so only the incoming time ranges
        are checked, even for late-arriving data. ``enrich`` may add columns to the rows being inserted.
        """
        deduplicated = df.dropDuplicates([key])
        is_initial_load = not self.exists()
        if is_initial_load:
            self.reset(enrich(deduplicated), sized_by=df)
        spans_by_partition = self.spans_of(df)
        spans = list(spans_by_partition.values())
        if spans and not is_initial_load:
            new_rows = deduplicated.join(
                self.read_during(spans).select(key), key, "left_anti"
            )
            self.append(enrich(new_rows), list(spans_by_partition))
        return spans


class WriteAheadLog:
    """A sequential log of a table's changes, each persisted before any table is modified.

    The table and each downstream table record the last ``journal_position`` they applied. Applying an entry must be
    idempotent, so that any subsequent load can recover from a crash at any point.
    """

    def __init__(self, table: Table):
        self._spark = table.spark
        self._folder = f"{table.folder}/journal"
        self._log = JsonLog(table.spark, f"{table.folder}/loads")

    def position(self) -> int:
        """Return the position of the latest entry, or 0 if the log is empty."""
        return self._log.length()

    def record(self, load_id: str, changes: DataFrame) -> DataFrame:
        """Append an entry and return its changes, read back from storage."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        changes.write.parquet(path)
        self._log.append(
            {"load_id": load_id, "path": path, "schema": changes.schema.jsonValue()}
        )
        return self._entry(self.position())

    def unseen_by(self, table: Table) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(position, changes)`` for each entry not yet applied to ``table``.

        Each position is committed after the caller's loop body completes without error. If the table doesn't exist
        yet, applying the first entry must create it.
        """
        for position in range(
            table.properties.get("journal_position", 0) + 1, self.position() + 1
        ):
            yield position, self._entry(position)
            table.note(journal_position=position)

    def _entry(self, position: int) -> DataFrame:
        entry = self._log.read(position)
        return self._spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            entry["path"]
        )


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into batches covering equal-width ranges of a non-null numeric or time column."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return [df] * num_batches
    data_type = df.schema[column].dataType
    boundaries = [
        F.lit(str(low + (high - low) // num_batches * i)).cast(data_type)
        for i in range(1, num_batches)
    ]
    batch_index = sum(
        ((F.col(column) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]
