"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than a sequence are split, into full-length pieces and a remainder. The pieces are hash-partitioned
into shards, and each shard is streamed through one packer, longest piece first. Token IDs go through a single shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.batches import (
    to_binary_array,
    flatten_bytes,
    iter_chunk_slices,
    concat_ranges,
    group_sorted_batches,
)
from tiffin.llm.corpus import select_id_and_text
from tiffin.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tiffin.session import task_count

SEQUENCE_TOKENS = 2048

# Each shard leaves about one sequence partially filled, which is negligible with thousands of documents per shard.
DOCS_PER_SHARD = 4096

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"


class BestFitPacker:
    """Assigns each piece to the open sequence with the least free space that still fits it.

    Uses a segment tree with one leaf per amount of free space. Each node stores the largest amount in its subtree that
    any sequence has, so searches and updates take ``log2(capacity)`` steps regardless of the number of open sequences.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and its offset within that sequence."""
        if self._most_room[1] >= length:
            free_space = self._least_room_for(length)
            sequence = self._with_room[free_space].pop()
            self._update(free_space)
        else:
            free_space = self._capacity
            sequence = self._opened
            self._opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence)
            self._update(free_space - length)
        return sequence, self._capacity - free_space

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        tree[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    The output columns are ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` (contiguous from 0) and ``token_ids`` (``TOKEN_ID_DTYPE`` bytes).

    Every row is treated as a document, including duplicates and rows with a null ID. Null or empty text encodes to just
    the end token. Pieces of equal length are placed in ``doc_id`` order. Unless there are duplicate rows, the result is
    independent of the input partitioning. Other columns are ignored, and empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    shards = docs.count() // docs_per_shard + 1
    return (
        select_id_and_text(docs)
        .withColumn("hash", F.xxhash64("doc_id", "text"))
        .mapInArrow(
            partial(_split_documents, vocabulary, capacity, shards),
            f"{_PIECE_SCHEMA}, shard int, token_ids binary",
        )
        .repartitionById(min(shards, task_count(docs.sparkSession)), "shard")
        .sortWithinPartitions(
            "shard", F.desc("length"), "doc_id", "start", "doc_tokens", "token_ids"
        )
        .mapInArrow(
            partial(_assign_to_sequences, vocabulary.compact_type, capacity, shards),
            f"{_PIECE_SCHEMA}, sequence_id long, offset long, token_ids binary",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, padded ``token_ids``, and per-piece ``doc_ids`` and ``lengths``.

    A sequence whose length is a power of two isn't padded, since it can be batched with others of that length.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    width = (
        F.when(F.bit_count("filled") == 1, F.col("filled"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = F.rpad(
        concatenated,
        width * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("filled"))
        .withColumns(
            {
                "token_ids": padded,
                "doc_ids": F.col("pieces.doc_id"),
                "lengths": F.col("pieces.length"),
            }
        )
        .drop("pieces", "filled")
    )


def _split_documents(
    vocabulary: Vocabulary,
    capacity: int,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split documents. Successive pieces and duplicate rows go to shards round-robin to avoid skew."""
    hash_counts = Counter()

    def assign_first_shard(row_hash: int) -> int:
        hash_counts[row_hash] += 1
        return (row_hash + hash_counts[row_hash]) % shards

    for batch in batches:
        for chunk, ids, bounds in vocabulary.encode_documents(batch["text"]):
            doc_tokens = np.diff(bounds)
            piece_counts = -(-doc_tokens // capacity)
            doc_index = np.repeat(np.arange(len(doc_tokens)), piece_counts)
            piece_index = concat_ranges(0, piece_counts)
            piece_bounds = np.append(
                bounds[doc_index] + piece_index * capacity, bounds[-1]
            )
            first_shards = np.array(
                [
                    assign_first_shard(row_hash)
                    for row_hash in batch["hash"][chunk].to_pylist()
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_index),
                    "start": piece_index * capacity,
                    "length": np.diff(piece_bounds),
                    "doc_tokens": doc_tokens[doc_index],
                    "shard": ((first_shards[doc_index] + piece_index) % shards).astype(
                        np.int32
                    ),
                    "token_ids": to_binary_array(ids, piece_bounds),
                }
            )


def _assign_to_sequences(
    compact_type: np.dtype,
    capacity: int,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        packer = BestFitPacker(capacity)
        for pieces in (
            batch[chunk]
            for batch in shard_batches
            for chunk in iter_chunk_slices(batch["token_ids"])
        ):
            sequence, offset = np.array(
                [packer.place(length) for length in pieces["length"].to_pylist()]
            ).T
            data, bounds = flatten_bytes(pieces["token_ids"])
            ids = to_binary_array(
                data.view(compact_type).astype(TOKEN_ID_DTYPE),
                bounds // compact_type.itemsize,
            )
            packed_cols = {
                "sequence_id": sequence * shards + shard,
                "offset": offset,
                "token_ids": ids,
            }
            yield pa.record_batch(
                {
                    name: pieces[name]
                    for name in ("doc_id", "start", "length", "doc_tokens")
                }
                | packed_cols
            )
