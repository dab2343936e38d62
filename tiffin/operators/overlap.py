"""Exact counts of the members shared by pairs of groups, such as the customers of two restaurants.

This set similarity join avoids a cross join: two groups become a candidate pair only if they share a member and their
sizes allow the required overlap. The cost is therefore linear in the input as long as each member belongs to few
groups. A *broad* (high-frequency) member, such as a guest account that has ordered from every restaurant, would make it
quadratic. Three techniques handle broad members while keeping the result exact:

* Prefix filtering: a group that must share ``n`` members still shares at least one after its ``n - 1`` most frequent
  members are pruned (Bayardo et al., "Scaling Up All Pairs Similarity Search", WWW 2007). Pruned members generate no
  candidates; they are counted afterwards for the candidates generated by other members.
* Indexing prefix: the smaller group of a pair needs a higher overlap, so it can skip a few more members. For those
  members it is *passive*: it is paired only with active groups (Xiao et al., "Efficient Similarity Joins", WWW 2008).
* Blocking: a broad member's remaining groups are split into blocks, so a task pairs at most two blocks at a time.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import look_up, salted_join
from tiffin.operators.rows import union_by_name, top_per_key
from tiffin.session import task_count
from tiffin.sources.scratch import materialize, materialize_all

# A member that belongs to more groups than this is considered broad. Also the target block size.
BROAD_MEMBER_THRESHOLD = 200

# Maximum number of members pruned per group. Any further broad members generate candidate pairs as usual.
MAX_PRUNED_MEMBERS = 32


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum overlap for two groups to qualify as a pair.

    Attributes:
        members: Minimum number of shared members, at least 1.
        similarity: Minimum Jaccard similarity (intersection size over union size).
        group_size: Minimum number of members in each group.
    """

    members: int = 1
    similarity: Fraction = Fraction(0)
    group_size: int = 1

    def needed_by(self, size: str) -> Column:
        """Return the minimum overlap that a group of this size needs with any other group."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return F.greatest(
            self.needed_between(size, str(self.group_size)),
            _ceil_div(f"{size} * {numerator}", denominator),
        )

    def needed_between(self, size: str, other_size: str) -> Column:
        """Return the minimum overlap required between two groups of these sizes."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return F.greatest(
            F.lit(self.members),
            _ceil_div(
                f"({size} + {other_size}) * {numerator}", numerator + denominator
            ),
        )


def find_overlapping_groups(
    memberships: DataFrame,
    overlap: OverlapThreshold,
    broad: int = BROAD_MEMBER_THRESHOLD,
) -> DataFrame:
    """Return the group pairs ``a < b`` that meet ``overlap``, with ``size_a``, ``size_b`` and the ``shared`` count.

    ``memberships`` must have two non-null columns, member and group, and no duplicates. It is scanned several times.
    """
    df = memberships.toDF("member", "group")
    group_sizes = df.groupBy("group").agg(F.count("*").alias("size"))
    counts = materialize_all(
        {
            "groups": group_sizes.filter(
                F.col("size") >= max(overlap.members, overlap.group_size)
            ),
            "broad": df.groupBy("member")
            .agg(F.count("*").alias("breadth"))
            .filter(F.col("breadth") > broad),
        }
    )
    with_sizes = salted_join(df, counts["groups"], "group", "inner")
    if counts["broad"].isEmpty():
        groups_by_member = (
            with_sizes.withColumn("spare", F.lit(0))
            .groupBy("member")
            .agg(_collect_groups())
        )
        return _count_pairs(_pairs_within_blocks(groups_by_member), overlap).drop(
            "spare"
        )

    broad_memberships = materialize(
        salted_join(with_sizes, counts["broad"], "member", "inner")
    )
    pruned = materialize(_select_pruned_members(broad_memberships, overlap))
    block_counts = materialize(
        _block_counts(
            _drop_pruned_members(salted_join(broad_memberships, pruned, "group")), broad
        )
    )
    blocks = _build_blocks(
        _drop_pruned_members(
            look_up(with_sizes, {"member": block_counts, "group": pruned})
        )
    )
    cooccurrences = union_by_name(
        [
            _pairs_within_blocks(blocks.filter("block < active_blocks")),
            _pairs_across_blocks(blocks),
        ]
    )
    candidates = materialize(_count_pairs(cooccurrences, overlap))
    return (
        union_by_name(
            [
                candidates,
                _count_shared_pruned_members(
                    candidates.filter("spare > 0"), pruned, broad_memberships
                ),
            ]
        )
        .groupBy("a", "b")
        .agg(
            F.max("size_a").alias("size_a"),
            F.max("size_b").alias("size_b"),
            F.sum("shared").alias("shared"),
        )
        .filter(F.col("shared") >= overlap.needed_between("size_a", "size_b"))
    )


def _select_pruned_members(
    broad_memberships: DataFrame, overlap: OverlapThreshold
) -> DataFrame:
    """Select the pruned (``aside``) and ``passive`` members of each group that has broad members.

    ``spare`` is an upper bound on the shared members that candidate generation can miss for a pair. All groups rank
    members in the same order, so every missed member is listed by at least one of the two groups.
    """
    top_members = top_per_key(
        broad_memberships,
        ["group"],
        [F.desc("breadth"), F.asc("member")],
        MAX_PRUNED_MEMBERS,
        "place",
    )
    is_pruned = F.col("place") < overlap.needed_by("size")
    is_passive = ~is_pruned & (F.col("place") < overlap.needed_between("size", "size"))
    return top_members.groupBy("group").agg(
        F.collect_list(F.when(is_pruned, F.col("member"))).alias("aside"),
        F.collect_list(F.when(is_passive, F.col("member"))).alias("passive"),
        F.max("place").alias("spare"),
    )


def _drop_pruned_members(df: DataFrame) -> DataFrame:
    unpruned = df.filter("array_contains(aside, member) IS NOT TRUE")
    return unpruned.withColumn(
        "is_passive", F.expr("array_contains(passive, member) IS TRUE")
    )


def _block_counts(memberships: DataFrame, block_size: int) -> DataFrame:
    return memberships.groupBy("member").agg(
        _ceil_div("count_if(NOT is_passive)", block_size).alias("active_blocks"),
        _ceil_div("count_if(is_passive)", block_size).alias("passive_blocks"),
    )


def _build_blocks(memberships: DataFrame) -> DataFrame:
    """Hash each member's groups into blocks, numbering active blocks first. A non-broad member has a single block."""
    group_hash = F.xxhash64("group")
    num_active = F.col("active_blocks")
    num_passive = F.col("passive_blocks")
    block = F.when(
        F.col("is_passive"), num_active + F.pmod(group_hash, num_passive)
    ).otherwise(F.pmod(group_hash, num_active))
    return (
        memberships.fillna({"spare": 0, "active_blocks": 1, "passive_blocks": 0})
        .groupBy("member", num_active, num_passive, block.alias("block"))
        .agg(_collect_groups())
    )


def _collect_groups() -> Column:
    return F.collect_list(F.struct("group", "size", "spare")).alias("these")


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr("these", "explode(these) AS x")
    return exploded.selectExpr("x", "explode(these) AS y").filter("x.group < y.group")


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    multi_block = blocks.filter(
        "active_blocks > 0 AND active_blocks + passive_blocks > 1"
    )
    return (
        multi_block.filter("block > 0")
        .withColumn(
            "partner", F.expr("explode(sequence(0, least(block, active_blocks) - 1))")
        )
        .repartition(task_count(blocks.sparkSession), "member", "partner")
        .join(
            multi_block.selectExpr("member", "block AS partner", "these AS those"),
            ["member", "partner"],
        )
        .selectExpr("those", "explode(these) AS one")
        .selectExpr("one", "explode(those) AS other")
        .selectExpr("least(one, other) AS x", "greatest(one, other) AS y")
    )


def _count_pairs(meetings: DataFrame, overlap: OverlapThreshold) -> DataFrame:
    """Count the co-occurrence rows of each group pair ``x < y`` and keep the pairs that can still meet ``overlap``."""
    min_overlap = overlap.needed_between("size_a", "size_b")
    pair_exprs = [
        "x.group AS a",
        "y.group AS b",
        "x.size AS size_a",
        "y.size AS size_b",
        "least(x.spare, y.spare) AS spare",
    ]
    candidates = meetings.selectExpr(*pair_exprs).filter(
        F.least("size_a", "size_b") >= min_overlap
    )
    pair_counts = candidates.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared")
    )
    return pair_counts.filter(F.col("shared") + F.col("spare") >= min_overlap)


def _count_shared_pruned_members(
    pairs: DataFrame, pruned: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count the shared members that candidate generation skipped.

    Members that are pruned in both groups, or passive in both, are counted directly. A member pruned by only one group
    is looked up in the other group's memberships.
    """
    member_lists = pruned.select("group", "aside", "passive")
    lookups = {
        side: member_lists.toDF(side, f"aside_{side}", f"passive_{side}")
        for side in "ab"
    }
    joined = look_up(pairs.select("a", "b"), lookups)
    probes = union_by_name(
        joined.selectExpr(
            "a",
            "b",
            f"{other} AS group",
            f"explode(array_except(aside_{side}, aside_{other})) AS member",
        )
        for side, other in ("ab", "ba")
    )
    matches = salted_join(
        probes, memberships, ["member", "group"], "left_semi"
    ).selectExpr("a", "b", "1 AS shared")
    shared_count_sql = "size(array_intersect(aside_a, aside_b)) + size(array_intersect(passive_a, passive_b))"
    return union_by_name(
        [joined.selectExpr("a", "b", f"{shared_count_sql} AS shared"), matches]
    )


def _ceil_div(dividend: str, divisor: int) -> Column:
    return F.expr(f"({dividend} + {divisor - 1}) div {divisor}")
