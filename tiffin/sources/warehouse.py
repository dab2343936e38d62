"""Warehouse storage: Parquet tables under one root directory, registered in the catalog as ``<layer>.<name>``.

Full rebuilds are blue/green: new data is written alongside the live data, then activated by a release log entry, so
readers never see a partially written table. The log is stored next to the data, so a new session can resume without a
persistent metastore.

An incremental load overwrites partitions in the live directory, which Spark does with a delete and a rename. Because
that is not atomic, the new data is staged and logged first. If the application fails mid-swap, readers use the staged
copy of those partitions, and the next writer retries the swap.

Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from dataclasses import replace as with_fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.sources import catalog
from tiffin.sources.files import Folder, JsonLog
from tiffin.sources.partitioning import (
    GRAIN_EXPRESSIONS,
    Partitioning,
    partition_by_hash,
    partition_by_id_range,
    partition_by_period,
    choose_partition_grain,
)
from tiffin.sources.scratch import new_scratch_path

# Target rows per partition for new tables, since incremental loads rewrite whole partitions.
PARTITION_ROWS = 1_000_000

# Compaction rewrites a partition that has at least this many files below this size.
MIN_SMALL_FILES = 8
SMALL_FILE_BYTES = 8 * 1024 * 1024

# Warehouse subdirectories that contain no tables, and table subdirectories that contain data files.
_NON_LAYER_FOLDERS = ("checkpoints", "models", "refresh_runs")
_DATA_FOLDERS = ("blue", "green", "staging", "journal")

_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class Release:
    """Metadata for one published version of a table.

    Attributes:
        path: Location of the data files.
        schema: The stored schema, including any partition column.
        columns: The columns exposed to readers.
        partitioning: The partitioning scheme, or None if the table is unpartitioned.
        properties: Arbitrary metadata set by the publishing job, such as its ``as_of``.
        staged_path: Location of staged partition data while a swap is in progress.
        staged: The names of the staged partitions.
    """

    path: str
    schema: StructType
    columns: list[str]
    partitioning: Partitioning | None = None
    properties: dict = field(default_factory=dict)
    staged_path: str | None = None
    staged: list[str] = field(default_factory=list)

    def to_note(self) -> dict:
        """Serialize the release to a JSON-compatible dict."""
        return {**asdict(self), "schema": self.schema.toNullable().jsonValue()}

    @classmethod
    def from_note(cls, entry: dict) -> "Release":
        """Deserialize a release from the output of :meth:`to_note`."""
        partitioning = (
            Partitioning(**entry["partitioning"]) if entry["partitioning"] else None
        )
        return cls(
            **{
                **entry,
                "schema": StructType.fromJson(entry["schema"]),
                "partitioning": partitioning,
            }
        )


class Warehouse:
    """A collection of tables stored under one root location.

    Args:
        spark: The session used for reads and writes.
        location: A directory shared by all executors. Defaults to a new directory under ``spark.checkpoint.dir``.
        grain: Time partition granularity for incrementally loaded tables. Inferred from the data if omitted.
        buckets: Number of partitions for tables partitioned by key. Inferred from the data if omitted.
        prefix: Prefix for layer names in the catalog, to isolate warehouses (``dev_gold``). If no location is given,
            ``scratch_`` is prepended, so the warehouse never replaces catalog entries that others read.
        partition_rows: Target rows per partition. Existing tables keep the partitioning they were created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        grain: str | None = None,
        buckets: int | None = None,
        prefix: str = "",
        partition_rows: int = PARTITION_ROWS,
    ):
        if grain and grain not in GRAIN_EXPRESSIONS:
            raise ValueError(
                f"grain must be one of {', '.join(GRAIN_EXPRESSIONS)}, not {grain!r}"
            )
        self.spark = spark
        self.location = Folder(
            spark, str(location or new_scratch_path(spark, "warehouse"))
        ).absolute_path()
        self.prefix = prefix if location else f"scratch_{prefix}"
        self._grain = grain
        self._buckets = buckets
        self.partition_rows = partition_rows

    def table(self, layer: str, name: str) -> "Table":
        """Return a handle to a table, whether or not it exists yet."""
        return Table(self, layer, name)

    def stored_tables(self, *layers: str) -> list["Table"]:
        """List the published tables in the given layers, or in all layers by default."""
        all_layers = (
            name
            for name in Folder(self.spark, self.location).names()
            if name not in _NON_LAYER_FOLDERS
        )
        folders = {
            layer: Folder(self.spark, f"{self.location}/{layer}")
            for layer in layers or all_layers
        }
        tables = (
            self.table(layer, name)
            for layer, folder in folders.items()
            for name in folder.names()
        )
        return [table for table in tables if table.exists()]

    def by_time(self, time_column: str, df: DataFrame) -> Partitioning:
        """Return a monthly, daily or hourly partitioning scheme for ``df``."""
        return partition_by_period(
            time_column,
            self._grain or choose_partition_grain(df, time_column, self.partition_rows),
        )

    def by_key(self, keys: Sequence[str], df: DataFrame) -> Partitioning:
        """Return a scheme that hash-partitions ``df`` on ``keys``."""
        return partition_by_hash(keys, self.buckets_for(df))

    def by_id_range(self, key: str, df: DataFrame) -> Partitioning:
        """Return a scheme that range-partitions ``df`` on the ID column ``key``."""
        return partition_by_id_range(df, key, self.buckets_for(df))

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{catalog.validate_identifier(self.prefix + layer)}.{catalog.validate_identifier(name)}"

    def create_namespace(self, layer: str) -> None:
        """Create the layer's catalog schema if it is missing."""
        catalog.create_namespace(
            self.spark, self.prefix + layer, f"{self.location}/{layer}"
        )

    def publish_view(self, layer: str, name: str, source: "Table") -> None:
        """Publish a pass-through view of ``source`` that stores no data and stays current across reloads."""
        self.create_namespace(layer)
        catalog.register_view(
            self.spark, self.catalog_name(layer, name), source.catalog_name
        )

    def published(self, layer: str, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.catalog_name(layer, name))

    def buckets_for(self, df: DataFrame) -> int:
        """Return the configured bucket count, or derive one from the row count of ``df``."""
        return self._buckets or df.count() // self.partition_rows + 1


class Table:
    """A Parquet table in the warehouse."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str):
        self.spark = warehouse.spark
        self.catalog_name = warehouse.catalog_name(layer, name)
        self.folder = f"{warehouse.location}/{layer}/{name}"
        self._warehouse = warehouse
        self.layer = layer
        self._releases = JsonLog(self.spark, f"{self.folder}/releases")

    def exists(self) -> bool:
        """Return whether the table has ever been published."""
        return self._releases.latest() is not None

    def is_partitioned(self) -> bool:
        """Return whether the table exists and is partitioned, which allows partition-level loads."""
        return self.exists() and self._live().partitioning is not None

    @property
    def path(self) -> str:
        """The data path of the current release."""
        return self._live().path

    @property
    def properties(self) -> dict:
        """The properties recorded with the current release; empty if the table doesn't exist yet."""
        return self._live().properties if self.exists() else {}

    @property
    def partitioning(self) -> Partitioning:
        """The partitioning scheme of the current release."""
        partitioning = self._live().partitioning
        if partitioning is None:
            raise ValueError(
                f"{self.catalog_name} isn't partitioned, so it can only be replaced whole"
            )
        return partitioning

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the current release, optionally limited to the given partitions."""
        release = self._live()
        if partitions is None and not release.staged:
            df = self.spark.read.schema(release.schema).parquet(release.path)
        else:
            names = set(
                map(str, self.partitions() if partitions is None else partitions)
            )
            df = self._scan(release.path, names.difference(release.staged))
            if release.staged:
                df = df.unionByName(
                    self._scan(release.staged_path, names.intersection(release.staged))
                )
        return df.selectExpr(*release.columns) if release.partitioning else df

    def replace(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        gather: bool = True,
        **properties,
    ) -> DataFrame:
        """Replace the whole table atomically and read it back. ``df`` may be derived from the current table."""
        blue = f"{self.folder}/blue"
        green = f"{self.folder}/green"
        inactive_path = green if self.exists() and self.path == blue else blue
        apply_partitioning = Partitioning.gathered if gather else Partitioning.labelled
        output_df, partition_cols = (
            (apply_partitioning(partitioning, df), [partitioning.column])
            if partitioning
            else (df, [])
        )
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            inactive_path, "overwrite", partition_cols
        )
        self._publish(
            Release(
                inactive_path, output_df.schema, df.columns, partitioning, properties
            )
        )
        return self.read()

    def attach(self, path: str, schema: StructType) -> None:
        """Publish external Parquet files as this table, without copying or ever modifying them."""
        self._publish(
            Release(Folder(self.spark, path).absolute_path(), schema, schema.names)
        )

    def note(self, **properties) -> None:
        """Update the given table properties."""
        self._releases.append(
            with_fields(self._live(), properties=self.properties | properties).to_note()
        )

    def partitions(self) -> list[str]:
        """Return the sorted names of the stored partitions."""
        prefix = f"{self.partitioning.column}="
        live_names = (
            name.removeprefix(prefix)
            for name in Folder(self.spark, self.path).names()
            if name.startswith(prefix)
        )
        return sorted({*live_names, *self._live().staged})

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted partition values of ``df``. Collects one value per partition to the driver."""
        values = df.selectExpr(self.partitioning.expression).distinct().collect()
        return sorted(value for (value,) in values)

    def append(self, df: DataFrame, partitions: Sequence = ()) -> None:
        """Append rows to a partitioned table. Pass their ``partitions``, if known, to skip partition discovery."""
        self._swap_in_staged()
        # Jobs with the same attempt ID share a temp directory. A unique ID avoids committing a killed job's files.
        writer = self.partitioning.gathered(df).write.option(
            _ATTEMPT_SETTING, uuid.uuid4().int % 2**31
        )
        writer.parquet(self.path, "append", self.partitioning.column)
        self.register(partitions)

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence, gather: bool = True, **properties
    ) -> None:
        """Atomically overwrite the given partitions with ``df`` and update ``properties``.

        Files in other partitions are left untouched. Set ``gather=False`` to skip the shuffle when each task already
        holds rows from only a few partitions, such as after scanning them.
        """
        self._swap_in_staged()
        if not partitions:
            return
        partitioning = self.partitioning.limited_to(partitions)
        output_df = partitioning.gathered(df) if gather else partitioning.labelled(df)
        staging = Folder(self.spark, f"{self.folder}/staging/{uuid.uuid4().hex}")
        output_df.write.parquet(staging.path, partitionBy=partitioning.column)
        staged_release = with_fields(
            self._live(), staged_path=staging.path, staged=list(map(str, partitions))
        )
        self._releases.append(
            with_fields(
                staged_release, properties=self.properties | properties
            ).to_note()
        )
        self._swap_in_staged()
        staging.file_system.delete(staging.hadoop_path, True)

    def purge(self) -> None:
        """Clear the inactive blue/green copy and any staging or journal data by overwriting them with zero rows."""
        self._swap_in_staged()
        for folder in (
            Folder(self.spark, f"{self.folder}/{name}") for name in _DATA_FOLDERS
        ):
            if folder.path != self.path and folder.any_name():
                self.read().limit(0).write.parquet(folder.path, "overwrite")

    def compact(self, fewest_files: int = MIN_SMALL_FILES) -> list[str]:
        """Compact partitions that have at least ``fewest_files`` small files, and return their names."""
        if not self.is_partitioned():
            return []
        names = self.partitions()
        folders = self._folders(self.path, names)
        small_file_counts = (
            sum(size < SMALL_FILE_BYTES for size in folder.file_sizes())
            for folder in folders
        )
        fragmented = [
            name
            for name, count in zip(names, small_file_counts)
            if count >= fewest_files
        ]
        if fragmented:
            df = with_fields(self.partitioning, is_coarse=False).gathered(
                self.read(fragmented)
            )
            self.replace_partitions(df, fragmented, gather=False)
        return fragmented

    def register(self, changed_partitions: Sequence = ()) -> None:
        """Register the current release in the session catalog."""
        release = self._live()
        table_args = (self.spark, self.catalog_name, release.schema, release.path)
        self._warehouse.create_namespace(self.layer)
        if release.partitioning:
            catalog.register_partitioned_table(
                *table_args, release.partitioning.column, changed_partitions
            )
        else:
            catalog.register_table(*table_args)

    def _publish(self, release: Release) -> None:
        self._releases.append(release.to_note())
        self.register()

    def _live(self) -> Release:
        entry = self._releases.latest()
        if entry is None:
            raise LookupError(
                f"{self.catalog_name} has not been stored in {self._warehouse.location}"
            )
        return Release.from_note(entry)

    def _swap_in_staged(self) -> None:
        release = self._live()
        if release.staged:
            self._overwrite(
                self._scan(release.staged_path, release.staged), release.staged
            )
            self.register(release.staged)
            self._releases.append(
                with_fields(release, staged_path=None, staged=[]).to_note()
            )

    def _overwrite(self, df: DataFrame, partitions: Sequence[str]) -> None:
        column = self.partitioning.column
        old_files = [
            (folder, folder.any_name())
            for folder in self._folders(self.path, partitions)
        ]
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", column
        )
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale data explicitly.
        for folder, old_file in old_files:
            if old_file and folder.has(old_file):
                df.limit(0).drop(column).write.parquet(folder.path, "overwrite")

    def _scan(self, path: str, partitions: Iterable[str]) -> DataFrame:
        """Read partitions by path. Unlike a partition filter, this avoids listing all the other directories."""
        schema = self._live().schema
        if partition_paths := [
            folder.path
            for folder in self._folders(path, sorted(partitions))
            if folder.any_name()
        ]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", path)
                .parquet(*partition_paths)
            )
        return self.spark.range(0).select().to(schema).limit(0)

    def _folders(self, path: str, partitions: Iterable[str]) -> list[Folder]:
        prefix = f"{path}/{self.partitioning.column}="
        return [Folder(self.spark, f"{prefix}{name}") for name in partitions]
