"""Cluster 64-bit fingerprints by Hamming distance, exactly and without an all-pairs comparison.

When split into ``n`` blocks, two fingerprints within distance ``d`` match on at least ``n - d`` blocks (Manku et al.,
WWW 2007). Each combination of that many blocks is a blocking key, and only fingerprints in one bucket are compared:

- A small bucket is self-joined.
- A medium bucket is searched in one task, which emits at most one edge per member instead of every close pair.
- An oversized bucket, such as one with many near-duplicates, is split again in the same way, on the bits that vary
  among its members. Fewer bits vary after each split, so this terminates after a few levels.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.components import connected_components
from tiffin.operators.joins import salted_join
from tiffin.operators.rows import union_by_name
from tiffin.sources.scratch import materialize

BITS = 64

# Maximum bucket sizes for a self-join and for a single-task search, respectively.
JOINED_BUCKET = 32
SEARCHED_BUCKET = 2048

# Key length is chosen so that, on average, at most this many unrelated fingerprints share a bucket.
_TARGET_BUCKET_SIZE = 8

_LINKS_PER_TASK = 1_000_000
_EDGE_SCHEMA = "a long, b long"


def hamming_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint (``node``) to the smallest fingerprint in its connected component (``root``).

    The input must be a materialized column of distinct ``fingerprint`` values. Roots themselves have no output row.
    """
    if not 1 <= 2**max_distance <= SEARCHED_BUCKET:
        raise ValueError(
            f"max_distance must be from 0 to {int(math.log2(SEARCHED_BUCKET))}"
        )
    return connected_components(
        _contract_edges(materialize(_find_neighbour_edges(fingerprints, max_distance)))
    )


def key_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Return each blocking key's bitmask as a signed long. Larger inputs use more blocks and therefore longer keys."""
    key_bits = math.log2(max(fingerprint_count / _TARGET_BUCKET_SIZE, 1))
    block_count = max(
        math.ceil(BITS * max_distance / (BITS - key_bits)), max_distance + 1
    )
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, block_count))
        for offset in range(block_count)
    ]
    masks = [
        sum(key_blocks)
        for key_blocks in combinations(blocks, block_count - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_neighbour_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance``."""
    masks = F.lit(key_masks(fingerprints.count(), max_distance)).cast("array<long>")
    pending = fingerprints.withColumns({"bucket": F.lit(0), "masks": masks})
    size, edges = F.col("size"), []
    split_masks = F.when(
        size > SEARCHED_BUCKET, _split_mask("varying", max_distance + 1)
    )
    while True:
        members = pending.withColumn("mask", F.explode("masks")).selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
        )
        buckets = materialize(
            members.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(size > 1)
            .select("bucket", size, split_masks.alias("masks"))
        )
        candidates = materialize(salted_join(members, buckets, "bucket", "inner"))
        edges.append(_joined(candidates.filter(size <= JOINED_BUCKET), max_distance))
        edges.append(
            _search_buckets(
                candidates.filter(size.between(JOINED_BUCKET + 1, SEARCHED_BUCKET)),
                max_distance,
            )
        )
        pending = candidates.filter(size > SEARCHED_BUCKET)
        if pending.isEmpty():
            return union_by_name(edges)


def _split_mask(mask_column: str, count: int) -> Column:
    """Distribute the set bits of a column round-robin across ``count`` masks."""
    set_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit({mask_column}, bit) = 1)"
    block_bits = f"filter({set_bits}, (bit, place) -> place % {count} = block)"
    block_mask = (
        f"aggregate({block_bits}, 0L, (total, bit) -> total | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {count - 1}), block -> {block_mask})")


def _joined(members: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        members.select("bucket", F.col("fingerprint").alias(side)) for side in "ab"
    )
    return (
        left.join(right, "bucket")
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def _search_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            star_edges = [
                _find_star_edges(bucket.values.to_numpy(), max_distance)
                for bucket in batch["members"]
            ]
            yield pa.record_batch(list(np.hstack(star_edges)), ["a", "b"])

    return (
        members.groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .mapInArrow(search, _EDGE_SCHEMA)
    )


def _find_star_edges(members: np.ndarray, max_distance: int) -> np.ndarray:
    bits = members.view(np.uint64)
    adjacency = np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    return _to_stars(members[np.stack(np.nonzero(adjacency))])


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract components locally within bounded chunks of edges, to reduce passes over the full edge set."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((2, 0), np.int64)]
        edge_count = 0
        for batch in batches:
            if edge_count >= _LINKS_PER_TASK:
                yield pa.record_batch(list(_to_stars(np.hstack(buffer))), ["a", "b"])
                buffer, edge_count = [], 0
            buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            edge_count += batch.num_rows
        yield pa.record_batch(list(_to_stars(np.hstack(buffer))), ["a", "b"])

    return edges.coalesce(edges.count() // _LINKS_PER_TASK + 1).mapInArrow(
        contract, _EDGE_SCHEMA
    )


def _to_stars(edges: np.ndarray) -> np.ndarray:
    """Convert a ``(2, n)`` edge array to star graphs that connect each component's smallest node to its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while ((endpoint_roots := root[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return np.stack([nodes[root], nodes])[:, nodes[root] != nodes]
