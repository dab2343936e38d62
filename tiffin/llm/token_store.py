"""Stores a corpus as raw token ids in shard files, with a minimal perfect hash index from document key to location.

Executors write and read the files; see ``token_files`` for the format. The driver collects only one row per file.
"""

import json
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    group_sorted_batches,
    iter_group_slices,
)
from tiffin.llm.corpus import select_id_and_text
from tiffin.llm.token_files import MANIFEST_FILE, TokenFiles, shard_file
from tiffin.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tiffin.operators.joins import salted_join
from tiffin.session import task_count
from tiffin.sources.files import Folder
from tiffin.sources.scratch import materialize

_KEYS_PER_PART = 1_000_000
_IDS_PER_READ = 2_000_000

_LOCATION_SCHEMA = "shard int, offset long, n_tokens long"
_CATALOG_SCHEMA = f"doc_id long, {_LOCATION_SCHEMA}, rank long"


class TokenStore:
    """A token store in a directory shared by all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._catalog_path = f"{path}/catalog"

    def write(self, docs: DataFrame, vocabulary: Vocabulary) -> "TokenStore":
        """Tokenize and store all rows by ascending ``doc_id``, appending the EOS token. The directory must be empty.

        A null or empty text is stored as just the EOS token. Null ids sort last. Rows with duplicate ids are all
        stored, ordered by text hash, as copies 0, 1, and so on. A document is never split across shards, regardless of
        length. Other columns are ignored, and empty input produces a store with no keys.
        """
        if self._folder.any_name() is not None:
            raise FileExistsError(f"{self._folder.path} is not empty")
        files = TokenFiles(self._folder.arrow_location(), vocabulary.compact_type.str)
        sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
        (
            select_id_and_text(docs)
            .withColumns(
                {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
            )
            .repartitionByRange(*sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(partial(_write_shard, files, vocabulary), _CATALOG_SCHEMA)
            .write.parquet(self._catalog_path)
        )
        shard_stats = (
            self._catalog()
            .groupBy("shard")
            .agg(F.sum("n_tokens"), F.count("*"))
            .collect()
        )
        shard_sizes = _to_dense_list(
            {shard: num_tokens for shard, num_tokens, _ in shard_stats}
        )
        num_partitions = max(
            len(shard_sizes),
            sum(count for *_, count in shard_stats) // _KEYS_PER_PART + 1,
        )
        key_counts = self._by_part(self._entries(), num_partitions).mapInArrow(
            partial(_write_index_parts, files), "part long, keys long"
        )
        completed_files = replace(
            files,
            shard_starts=list(accumulate(shard_sizes[:-1], initial=0)),
            part_sizes=_to_dense_list(dict(key_counts.collect()), num_partitions),
        )
        self._folder.create(MANIFEST_FILE, completed_files.manifest())
        return self

    def files(self) -> TokenFiles:
        """Return a reader for constant-time lookups of single documents, with or without Spark."""
        return TokenFiles(
            self._folder.arrow_location(),
            **json.loads(self._folder.read(MANIFEST_FILE)),
        )

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return self._entries().select("doc_id", "copy")

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Read documents through the index. ``keys`` has a ``doc_id`` column and an optional ``copy`` (default 0).

        Returns one row per distinct key found in the store: the key, ``start`` (the document's global token offset),
        ``n_tokens`` and ``token_ids`` (bytes of ``TOKEN_ID_DTYPE``).
        """
        files = self.files()
        copy = F.coalesce("copy", F.lit(0)) if "copy" in keys.columns else F.lit(0)
        lookup_keys = keys.select(
            F.col("doc_id").cast("long"), copy.cast("long").alias("copy")
        ).distinct()
        return (
            self._by_part(lookup_keys, len(files.part_sizes))
            .mapInArrow(
                partial(_lookup_locations, files),
                f"doc_id long, copy long, {_LOCATION_SCHEMA}",
            )
            .repartitionById(self._tasks_for(len(files.shard_starts)), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                partial(_fetch_tokens, files),
                "doc_id long, copy long, start long, n_tokens long, token_ids binary",
            )
        )

    def _catalog(self) -> DataFrame:
        """Read the document catalog. ``rank`` is a document's zero-based position within its shard."""
        return self._spark.read.schema(_CATALOG_SCHEMA).parquet(self._catalog_path)

    def _entries(self) -> DataFrame:
        """Return the catalog with a ``copy`` column. Rows with the same id are contiguous but may span shards."""
        preceding_window = "OVER (PARTITION BY doc_id ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        copy_offsets = (
            self._catalog()
            .groupBy("doc_id", "shard")
            .agg(F.count("*").alias("here"), F.min("rank").alias("first_rank"))
            .withColumn("before", F.expr(f"coalesce(sum(here) {preceding_window}, 0)"))
            .filter("before + here > 1")
            .selectExpr("doc_id", "shard", "before - first_rank AS shift")
        )
        joined = salted_join(
            self._catalog(),
            materialize(copy_offsets),
            ["doc_id", "shard"],
            null_safe=True,
        )
        return joined.withColumn("copy", F.expr("coalesce(rank + shift, 0)")).drop(
            "rank", "shift"
        )

    def _by_part(self, df: DataFrame, num_partitions: int) -> DataFrame:
        with_partition_id = df.withColumn(
            "part",
            F.pmod(F.xxhash64("doc_id", "copy"), F.lit(num_partitions)).cast("int"),
        )
        return with_partition_id.repartitionById(
            self._tasks_for(num_partitions), "part"
        ).sortWithinPartitions("part")

    def _tasks_for(self, file_count: int) -> int:
        return min(file_count, task_count(self._spark))


def _to_dense_list(values_by_index: dict[int, int], min_length: int = 1) -> list[int]:
    return [
        values_by_index.get(i, 0)
        for i in range(max(min_length, max(values_by_index, default=0) + 1))
    ]


def _write_shard(
    files: TokenFiles, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    token_offset = 0
    doc_offset = 0
    with files.writing(shard_file(shard)) as file:
        for batch in batches:
            for chunk, ids, offsets in vocabulary.encode_documents(batch["text"]):
                file.write(ids.tobytes())
                doc_ids = batch["doc_id"][chunk]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": np.full(len(doc_ids), shard, np.int32),
                        "offset": token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "rank": doc_offset + np.arange(len(doc_ids)),
                    }
                )
                token_offset, doc_offset = token_offset + len(ids), doc_offset + len(
                    doc_ids
                )


def _write_index_parts(
    files: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id, partition_batches in group_sorted_batches(batches, "part"):
        entries = pa.concat_batches(list(partition_batches))
        files.write_index(partition_id, entries)
        yield pa.record_batch({"part": [partition_id], "keys": [entries.num_rows]})


def _lookup_locations(
    files: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id, partition_batches in group_sorted_batches(batches, "part"):
        for keys, slots in files.locate(partition_id, partition_batches):
            locations = {
                name: slots[name].copy() for name in ("shard", "offset", "n_tokens")
            }
            yield pa.record_batch(
                {"doc_id": keys["doc_id"], "copy": keys["copy"]} | locations
            )


def _fetch_tokens(
    files: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read token ids from the shards, coalescing reads of adjacent documents."""
    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        for batch in shard_batches:
            offsets, lengths = batch["offset"].to_numpy(), batch["n_tokens"].to_numpy()
            output_offsets = lengths_to_offsets(lengths)[:-1]
            cumulative_gaps = offsets - output_offsets
            read_groups = list(
                iter_group_slices(cumulative_gaps + output_offsets // _IDS_PER_READ)
            )
            id_arrays = files.read_ids(
                shard,
                [(offsets[group.start], lengths[group].sum()) for group in read_groups],
            )
            for group, ids in zip(read_groups, id_arrays, strict=True):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][group],
                        "copy": batch["copy"][group],
                        "start": files.shard_starts[shard] + offsets[group],
                        "n_tokens": lengths[group],
                        "token_ids": to_binary_array(
                            ids.astype(TOKEN_ID_DTYPE),
                            lengths_to_offsets(lengths[group]),
                        ),
                    }
                )
