"""Exact top-k nearest neighbours of each group by shared member count, without enumerating all pairs.

If a few broad (high-frequency) members belong to nearly all groups, nearly all pairs overlap. Groups are therefore
paired directly only through narrow (low-frequency) members. Groups with the same set of broad members share a
*signature* (the ``kind`` column), and broad overlap is computed between signatures. For any group, all candidates with
the same signature and no narrow overlap with it are tied, so only the first few need to be considered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import look_up, salted_join
from tiffin.operators.overlap import (
    BROAD_MEMBER_THRESHOLD,
    OverlapThreshold,
    find_overlapping_groups,
)
from tiffin.operators.rows import union_by_name, top_per_key
from tiffin.sources.scratch import materialize, materialize_all


def find_nearest_groups(
    memberships: DataFrame,
    k: int,
    min_shared: int,
    broad_threshold: int = BROAD_MEMBER_THRESHOLD,
) -> DataFrame:
    """Return each group's top ``k`` neighbours that share at least ``min_shared`` members, breaking ties by lowest id.

    The output columns are ``group``, ``other``, ``shared`` and ``rank``. See ``find_overlapping_groups`` for the format
    of ``memberships``.
    """
    grouped = find_candidate_pairs(memberships, k, min_shared, broad_threshold).groupBy(
        "group", "other"
    )
    return _top_neighbours(grouped.agg(F.max("shared").alias("shared")), "group", k)


def find_candidate_pairs(
    memberships: DataFrame,
    k: int,
    min_shared: int,
    broad_threshold: int = BROAD_MEMBER_THRESHOLD,
) -> DataFrame:
    """Return a superset of the nearest-neighbour pairs. If a pair appears twice, the higher ``shared`` is correct."""
    df = memberships.toDF("member", "group")
    broad_members = materialize(
        df.groupBy("member")
        .count()
        .filter(F.col("count") > broad_threshold)
        .select("member")
    )
    if broad_members.isEmpty():
        return _symmetrize_pairs(
            find_overlapping_groups(df, OverlapThreshold(min_shared), broad_threshold)
        )
    subsets = {
        how: salted_join(df, broad_members, "member", how)
        for how in ("left_anti", "left_semi")
    }
    narrow_df, broad_df = materialize_all(subsets).values()
    signatures = materialize(_member_set_signatures(broad_df))
    signature_members = materialize(
        salted_join(broad_df, signatures, "group", "inner")
        .select("member", "kind")
        .distinct()
    )
    narrow_pairs = _add_broad_member_overlap(
        materialize(
            find_overlapping_groups(narrow_df, OverlapThreshold(), broad_threshold)
        ),
        signatures,
        signature_members,
    )
    broad_pairs = _find_pairs_by_broad_members(
        signatures, signature_members, k, OverlapThreshold(min_shared), broad_threshold
    )
    return union_by_name(
        [
            _symmetrize_pairs(narrow_pairs.filter(F.col("shared") >= min_shared)),
            broad_pairs,
        ]
    )


def _member_set_signatures(broad_df: DataFrame) -> DataFrame:
    """Compute each group's signature from its broad member count and a 128-bit hash, without collecting the members."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(name), "member")).alias(name)
        for name in ("high", "low")
    )
    return broad_df.groupBy("group").agg(
        F.struct(F.count("*").alias("size"), *hashes).alias("kind")
    )


def _add_broad_member_overlap(
    pairs: DataFrame, signatures: DataFrame, signature_members: DataFrame
) -> DataFrame:
    """Add each pair's broad member overlap to ``shared``, looking up the smaller member set in the larger one."""
    lookups = {side: signatures.toDF(side, f"kind_{side}") for side in "ab"}
    ordered_pair_sql = (
        "struct(least(kind_a, kind_b) AS smaller, greatest(kind_a, kind_b) AS larger)"
    )
    with_signatures = materialize(
        look_up(pairs, lookups).selectExpr(
            "a",
            "b",
            "shared",
            f"IF(kind_a IS NULL OR kind_b IS NULL, NULL, {ordered_pair_sql}) AS kinds",
        )
    )
    signature_pairs = (
        with_signatures.select("kinds")
        .dropna()
        .distinct()
        .withColumn("kind", F.col("kinds.smaller"))
    )
    probe_df = salted_join(
        signature_pairs, signature_members, "kind", "inner"
    ).withColumn("kind", F.col("kinds.larger"))
    overlap_counts = (
        salted_join(probe_df, signature_members, ["member", "kind"], "left_semi")
        .groupBy("kinds")
        .count()
    )
    joined = salted_join(with_signatures, materialize(overlap_counts), "kinds")
    return joined.selectExpr("a", "b", "shared + coalesce(count, 0) AS shared")


def _find_pairs_by_broad_members(
    signatures: DataFrame,
    signature_members: DataFrame,
    k: int,
    min_overlap: OverlapThreshold,
    broad_threshold: int,
) -> DataFrame:
    """Find each group's top neighbours by broad members only. Keeps ``k + 1`` per signature to allow for self-pairs."""
    self_pairs = signatures.selectExpr(
        "kind AS group", "kind AS other", "kind.size AS shared"
    ).distinct()
    signature_pairs = union_by_name(
        [
            _symmetrize_pairs(
                find_overlapping_groups(signature_members, min_overlap, broad_threshold)
            ),
            self_pairs,
        ]
    )
    eligible_pairs = materialize(
        signature_pairs.filter(F.col("shared") >= min_overlap.members).toDF(
            "kind", "other_kind", "shared"
        )
    )
    representatives = top_per_key(
        signatures, ["kind"], [F.asc("group")], k + 1, "place"
    ).drop("place")
    candidates = salted_join(
        eligible_pairs,
        representatives.toDF("other", "other_kind"),
        "other_kind",
        "inner",
    )
    top_candidates = materialize(
        _top_neighbours(candidates, "kind", k + 1).select("kind", "other", "shared")
    )
    return (
        salted_join(signatures, top_candidates, "kind", "inner")
        .filter("group != other")
        .drop("kind")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) AS (group, other)", "shared")


def _top_neighbours(pairs: DataFrame, key: str, k: int) -> DataFrame:
    return top_per_key(pairs, [key], [F.desc("shared"), F.asc("other")], k, "rank")
