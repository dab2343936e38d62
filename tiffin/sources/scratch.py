"""Scratch storage for intermediate results, in the shared directory set by ``spark.checkpoint.dir``.

Materializing a result there as Parquet protects it from executor loss, truncates its lineage, enables column pruning
and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import map_concurrently
from tiffin.sources.files import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_on_written: ContextVar[Callable[[Folder], None]] = ContextVar(
    "on_written",
    default=lambda folder: folder.file_system.deleteOnExit(folder.hadoop_path),
)

_folder_by_frame: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tiffin/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, folders_by: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a scan of the result, in ``spark`` or the original session.

    The files are deleted when the enclosing :func:`scratch_scope` exits or, without one, when the application does.
    Set ``folders_by`` to partition by a low-cardinality column whose values will be read separately.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path, partitionBy=folders_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _folder_by_frame[materialized_df] = Folder(spark, path)
    _on_written.get()(_folder_by_frame[materialized_df])
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Immediately delete the files backing DataFrames returned by :func:`materialize`. They must not be read again."""
    for folder in map(_folder_by_frame.pop, materialized_dfs):
        folder.file_system.delete(folder.hadoop_path, True)


def materialize_all[Name](dfs: Mapping[Name, DataFrame]) -> dict[Name, DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return dict(zip(dfs, map_concurrently(spark, materialize, dfs.values())))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's :func:`materialize` output on exit, so it doesn't accumulate in long-running jobs."""
    created_folders: list[Folder] = []
    token = _on_written.set(created_folders.append)
    try:
        yield
    finally:
        _on_written.reset(token)
        for folder in created_folders:
            folder.file_system.delete(folder.hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return sc.getCheckpointDir()
