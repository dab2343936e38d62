"""Exact similarity self-join for strings within edit distance 2, without an all-pairs comparison.

Each string is split into six segments. Two edits affect at most two of them, so the other four also appear in any
match, shifted by insertions or deletions (the partition filter of Li et al., "Pass-Join", VLDB 2011). The blocking key
is a hash of four such segments. It covers two thirds of the string, so a common suffix such as "Kitchen" does not
produce candidates on its own. The number of hashes per string is independent of its length.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import look_up, salted_join
from tiffin.operators.rows import union_by_name
from tiffin.operators.sizes import is_broadcastable
from tiffin.session import task_count
from tiffin.sources.scratch import materialize

# Larger hash buckets are not paired directly, but subdivided by the segments omitted from the hash.
MAX_BUCKET_SIZE = 500

# Spark's levenshtein takes quadratic time even with a threshold, so it is not called on strings longer than this.
LONG_TEXT_THRESHOLD = 100

_NUM_SEGMENTS = 6
_MAX_REFINEMENTS = 3
_OMITTED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))

# A segmentation lists the two omitted segments and their length deltas. The longer string of a pair is the one shifted.
_BASE_SEGMENTATIONS = [
    (first, second, 0, 0) for first, second in _OMITTED_SEGMENT_PAIRS
]
_SHIFTED_SEGMENTATIONS = [
    *(
        (first, second, *deltas)
        for first, second in _OMITTED_SEGMENT_PAIRS
        for deltas in ((0, 0), (1, 0), (0, 1), (1, 1), (1, -1))
    ),
    *((first, first + 1, 2, 0) for first in range(_NUM_SEGMENTS - 1)),
    (_NUM_SEGMENTS - 2, _NUM_SEGMENTS - 1, 0, 2),
]


def find_pairs_within_two_edits(
    df: DataFrame,
    scope_col: str,
    text_col: str,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    long_text_threshold: int = LONG_TEXT_THRESHOLD,
) -> DataFrame:
    """Find pairs of distinct strings that share a ``scope_col`` value and are at most two edits apart.

    Returns one row per pair, with the scope column, ``text_a``, ``text_b`` and ``edits``. An edit inserts, deletes or
    substitutes one code point. Strings are deduplicated first, so duplicates add no comparisons.
    """
    deduplicated = (
        df.select(scope_col, F.col(text_col).alias("text")).dropna().distinct()
    )
    texts = materialize(deduplicated.withColumn("id", F.monotonically_increasing_id()))
    candidates = materialize(
        _find_candidate_pairs(
            texts.select("id", F.xxhash64(scope_col).alias("within"), "text"),
            max_bucket_size,
        )
    )
    lookups = {
        "a": texts.selectExpr("id AS a", scope_col, "text AS text_a"),
        "b": texts.selectExpr("id AS b", f"{scope_col} AS scope_b", "text AS text_b"),
    }
    pairs = _filter_by_edit_distance(
        look_up(candidates, lookups).filter(f"{scope_col} = scope_b"),
        long_text_threshold,
    )
    return pairs.select(scope_col, "text_a", "text_b", "edits")


def _filter_by_edit_distance(pairs: DataFrame, long_text_threshold: int) -> DataFrame:
    """Keep pairs with an edit distance of 1 or 2, and add the distance as ``edits``.

    Long strings are first stripped of their common prefix and suffix, which preserves the distance. If the remainders
    are still long, they differ at both ends. That takes two edits, so everything in between must be equal.
    """
    is_long = f"length(rest_a) > {long_text_threshold}"
    df = pairs.withColumns({"rest_a": F.col("text_a"), "rest_b": F.col("text_b")})
    trimmed_and_reversed = {
        name: F.expr(f"reverse(substr({name}, common + 1))")
        for name in ("rest_a", "rest_b")
    }
    for _ in range(2):
        df = df.withColumn(
            "common",
            F.expr(
                f"IF({is_long}, {_common_prefix_length_sql('rest_a', 'rest_b')}, 0)"
            ),
        )
        df = df.withColumns(trimmed_and_reversed)
    # An edit at either end consumes a code point from both strings (substitution) or from one (insertion or deletion).
    middle_matches = (
        f"substr(rest_a, {1 + start_a}, length(rest_a) - {start_a + end_a})"
        f" = substr(rest_b, {1 + start_b}, length(rest_b) - {start_b + end_b})"
        for (start_a, start_b), (end_a, end_b) in product(
            [(1, 1), (1, 0), (0, 1)], repeat=2
        )
    )
    distance_sql = f"IF({is_long}, IF({' OR '.join(middle_matches)}, 2, -1), levenshtein(rest_a, rest_b, 2))"
    # Use explode so the distance is computed once. Predicate pushdown would inline all steps above into a plain filter.
    return df.withColumn("edits", F.expr(f"explode(array({distance_sql}))")).filter(
        "edits > 0"
    )


def _common_prefix_length_sql(left_col: str, right_col: str) -> str:
    """Build SQL that finds the common prefix length of two distinct strings by binary search."""
    step_sizes = ", ".join(str(2**power) for power in range(29, -1, -1))
    prefixes_match = f"left({left_col}, known + half) = left({right_col}, known + half)"
    return f"aggregate(array({step_sizes}), 0, (known, half) -> IF({prefixes_match}, known + half, known))"


def _find_candidate_pairs(texts: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return candidate id pairs, a superset of the true matches.

    Strings such as a chain's numbered branches share most segments and produce oversized buckets. Matches in such a
    bucket must also be within two edits on the omitted segments, so the search is repeated on those segments alone.
    """
    candidate_dfs = []
    for refinements_left in range(_MAX_REFINEMENTS, -1, -1):
        base_hashes = materialize(
            _compute_segment_hashes(texts, _BASE_SEGMENTATIONS).drop("left_out")
        )
        bucket_sizes = (
            base_hashes.filter(F.col("size") > _NUM_SEGMENTS).groupBy("hash").count()
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > max_bucket_size).select("hash")
        )
        shifted_hashes = _compute_segment_hashes(texts, _SHIFTED_SEGMENTATIONS)
        if not refinements_left or oversized.isEmpty():
            candidate_dfs.append(_join_on_hashes(shifted_hashes, base_hashes))
            break
        candidate_dfs.append(
            _join_on_hashes(
                shifted_hashes, salted_join(base_hashes, oversized, "hash", "left_anti")
            )
        )
        to_refine = salted_join(shifted_hashes, oversized, "hash", "left_semi")
        texts = materialize(
            to_refine.selectExpr("id", "hash AS within", "left_out AS text")
        )
    return union_by_name(candidate_dfs).distinct()


def _join_on_hashes(shifted_hashes: DataFrame, base_hashes: DataFrame) -> DataFrame:
    """Return id pairs that share a segment hash.

    The planner ignores that each string explodes into many hashes and would treat ``shifted_hashes`` as the smaller
    side. The materialized ``base_hashes`` is therefore broadcast if its actual size allows. Otherwise
    ``shifted_hashes`` is materialized too, so that its size estimate is accurate.
    """
    probe_df = shifted_hashes.select("hash", "id")
    build_df = base_hashes.selectExpr("hash", "id AS other")
    if is_broadcastable(build_df):
        joined = probe_df.join(F.broadcast(build_df), "hash")
    else:
        joined = salted_join(materialize(probe_df), build_df, "hash", "inner")
    return joined.filter("id != other").selectExpr(
        "least(id, other) AS a", "greatest(id, other) AS b"
    )


def _compute_segment_hashes(
    texts: DataFrame, segmentations: Sequence[tuple[int, int, int, int]]
) -> DataFrame:
    """Compute one hash per string and segmentation.

    Segment boundaries are based on the matching string's length, ``size``, offset by earlier segments' length deltas.
    """
    # Each string explodes into up to 80 rows, so use more partitions than the input size alone would suggest.
    return (
        texts.repartition(task_count(texts.sparkSession), "id")
        .withColumn("size", F.length("text"))
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(str, segmentations))})) AS (i, j, i_growth, j_growth)",
        )
        .withColumn("size", F.expr("size - i_growth - j_growth"))
        .filter("size >= 0")
        .selectExpr(
            "*",
            f"int(size * i div {_NUM_SEGMENTS}) AS i_start",
            f"int(size * (i + 1) div {_NUM_SEGMENTS}) + i_growth AS i_end",
            f"int(size * j div {_NUM_SEGMENTS}) + i_growth AS j_start",
            f"int(size * (j + 1) div {_NUM_SEGMENTS}) + i_growth + j_growth AS j_end",
        )
        .selectExpr(
            "id",
            "size",
            "xxhash64(within, size, i, j, left(text, i_start), substr(text, i_end + 1, j_start - i_end),"
            " substr(text, j_end + 1)) AS hash",
            "substr(text, i_start + 1, i_end - i_start) || substr(text, j_start + 1, j_end - j_start) AS left_out",
        )
    )
