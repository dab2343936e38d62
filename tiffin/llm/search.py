"""Exact top-k search by inner product over a table of integer vectors.

Vectors are hash-partitioned into shards of bounded size, and a task builds a ball tree for each shard. Queries are
streamed through the trees in blocks, so neither side is collected or broadcast. Shards are searched in rounds of
increasing size. After each round, a query's kth result becomes the pruning threshold for the remaining shards, which
return only better results.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.ball_tree import NO_SCORE, BallTree, TopKResults
from tiffin.llm.batches import group_sorted_batches
from tiffin.operators.rows import first_per_key, union_by_name, top_per_key
from tiffin.session import task_count
from tiffin.sources.scratch import materialize

# Total vector components per shard. Each uses a small multiple of 8 bytes of task memory.
SHARD_COMPONENTS = 1_000_000

_QUERIES_PER_BLOCK = 1024
_WAVE_GROWTH = 8

# Bounding vector norms by this value guarantees that every inner product fits in a long.
_MAX_VECTOR_NORM = 2**31


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``.

    Returns null if the vector is null, if any component is null or non-finite, or if its scores could overflow a long.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    norm = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm < _MAX_VECTOR_NORM, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, such as the output of :func:`quantize`. Ties go to the
    smaller ID, and a query never matches its own ID. Rows with a null ID, vector or component are dropped. Rows are
    deduplicated by ID, keeping the vector that sorts first. Shorter vectors are zero-padded. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_deduplicate_vectors(queries))
    candidates = materialize(_deduplicate_vectors(candidates))
    count, width = candidates.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    shards = max(math.ceil(count * width / shard_components), 1)

    def compute_shard(shard_offset: Column) -> Column:
        return (
            (F.pmod(F.xxhash64("vec_id"), F.lit(shards)) + shard_offset) % shards
        ).cast("int")

    points = candidates.withColumns(
        {"shard": compute_shard(F.lit(0)), "is_query": F.lit(0)}
    )
    top_k = candidates.limit(0).selectExpr(
        "vec_id AS query_id", "vec_id", "0L AS score", "0 AS rank"
    )
    for first, last in _iter_shard_ranges(shards):
        thresholds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar_score", "vec_id AS bar_id"
        )
        shard_queries = (
            queries.join(thresholds, "vec_id", "left")
            .withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
            .withColumns({"shard": compute_shard(F.col("shard")), "is_query": F.lit(1)})
        )
        shard_results = (
            union_by_name([points, shard_queries])
            .repartitionById(min(shards, task_count(queries.sparkSession)), "shard")
            .sortWithinPartitions("shard", "is_query", "vec_id")
            .mapInArrow(
                partial(_search_shards, k, width),
                "query_id long, vec_id long, score long",
            )
        )
        merged_results = union_by_name([top_k.drop("rank"), shard_results])
        top_k = materialize(
            top_per_key(
                merged_results,
                ["query_id"],
                [F.desc("score"), F.asc("vec_id")],
                k,
                "rank",
            )
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return first_per_key(valid_df, ["vec_id"], [F.asc("vector")])


def _iter_shard_ranges(shards: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last shard of each search round, as offsets from the shard that the query hashes to."""
    start = 0
    while start < shards:
        end = min(max(start * _WAVE_GROWTH, 1), shards)
        yield start, end - 1
        start = end


def _search_shards(
    k: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in group_sorted_batches(batches, "shard"):
        tree = None
        for is_query, group_batches in group_sorted_batches(shard_batches, "is_query"):
            if not is_query:
                points = pa.concat_batches(list(group_batches))
                tree = BallTree(
                    points["vec_id"].to_numpy(), _to_matrix(points["vector"], width)
                )
            elif tree:
                for batch in group_batches:
                    for start in range(0, batch.num_rows, _QUERIES_PER_BLOCK):
                        yield _search_block(
                            tree, batch.slice(start, _QUERIES_PER_BLOCK), k, width
                        )


def _search_block(
    tree: BallTree, block: pa.RecordBatch, k: int, width: int
) -> pa.RecordBatch:
    query_ids = block["vec_id"].to_numpy()
    top_k = TopKResults(
        k,
        block["bar_score"].fill_null(NO_SCORE).to_numpy(),
        block["bar_id"].fill_null(0).to_numpy(),
    )
    tree.search(query_ids, _to_matrix(block["vector"], width), top_k)
    query_indices, ids, scores = top_k.found()
    return pa.record_batch(
        {"query_id": query_ids[query_indices], "vec_id": ids, "score": scores}
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width``. Truncated query components would only multiply zeros."""
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(max(width, lengths.max())) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix[:, :width]
