"""Tests for the generic operators against brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tiffin.operators import overlap as overlap_module
from tiffin.operators.components import connected_components
from tiffin.operators.edit_distance import find_pairs_within_two_edits
from tiffin.operators.joins import look_up, repeated_join, salted_join
from tiffin.operators.neighbours import find_nearest_groups, find_candidate_pairs
from tiffin.operators.overlap import OverlapThreshold, find_overlapping_groups
from tiffin.operators.ranking import (
    compute_global_running_totals,
    percentile,
    value_distribution,
)
from tiffin.operators.rows import explode_range

pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.fixture
def dice():
    return random.Random(11)


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 997 END AS key"
    )


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, null_safe):
    df = make_skewed_df(spark, 600)
    lookup_df = make_df(
        spark,
        "key long, tag string",
        [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (5000, "e")],
    )
    renamed_df = lookup_df.toDF("other", "tag")
    expected_df = df.join(
        renamed_df, F.expr("key <=> other" if null_safe else "key = other"), how
    ).drop("other")
    assert collect_sorted_rows(
        salted_join(df, lookup_df, "key", how, null_safe)
    ) == collect_sorted_rows(expected_df)


def test_hot_and_null_keys_are_spread_across_partitions(spark):
    df = make_skewed_df(spark, 30_000)
    lookup_df = spark.range(997).selectExpr("id AS key", "id AS tag")
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(look_up(df, {"key": lookup_df})) < 1 / 4
    with repeated_join(df.dropna(), "key") as join:
        assert largest_partition_share(join(lookup_df)) < 1 / 4
        assert join(lookup_df).count() == 20_000


def test_duplicate_rows_are_spread_across_partitions(spark):
    df = spark.range(0, 32_000, numPartitions=64).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    assert (
        largest_partition_share(salted_join(df, spark.range(9).toDF("key"), "key"))
        < 1 / 3
    )


def test_global_running_totals(spark, dice):
    amounts = sorted(
        ((dice.choice([0, 0, dice.randint(1, 99)]), row_id) for row_id in range(2000)),
        reverse=True,
    )
    df = make_df(spark, "amount long, id long", dice.sample(amounts, len(amounts)))
    ranked_df, totals = compute_global_running_totals(
        df,
        [F.desc("amount"), F.desc("id")],
        {"rank": F.lit(1), "so_far": F.col("amount")},
    )
    running_totals = list(accumulate(amount for amount, _ in amounts))
    assert_same_rows(
        collect_sorted_rows(ranked_df),
        [(*row, rank, running_totals[rank - 1]) for rank, row in enumerate(amounts, 1)],
    )
    assert totals == {"rank": 2000, "so_far": running_totals[-1]}


def test_percentiles_are_exact_at_any_magnitude_and_sign(spark, dice):
    groups = {
        key: [
            dice.choice([0, 7, dice.randint(-(10**size), 10**size)])
            for _ in range(size * 20)
        ]
        for key, size in (("few", 1), (None, 3), ("wide", 15))
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percents = (1, 25, 50, 95, 100)
    distribution = value_distribution(
        make_df(spark, "key string, value long", rows), ["key"], "value"
    )
    expected = [
        (
            key,
            *(
                sorted(values)[-(-len(values) * percent // 100) - 1]
                for percent in percents
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            distribution.groupBy("key").agg(*(percentile("value", p) for p in percents))
        ),
        expected,
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark, dice):
    chain, star, ring = (
        dice.sample(range(start, start + 150), 150) for start in (0, 1000, 2000)
    )
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        (5000, 5000),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        collect_sorted_rows(
            connected_components(make_df(spark, "a int, b int", edges * 2))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("overlap", "broad"),
    [
        (OverlapThreshold(members=3), 200),
        (OverlapThreshold(members=3), 6),
        (OverlapThreshold(members=2), 3),
        (OverlapThreshold(members=1), 6),
        (OverlapThreshold(similarity=Fraction(1, 5), group_size=12), 200),
        (OverlapThreshold(similarity=Fraction(1, 5), group_size=12), 6),
        (OverlapThreshold(similarity=Fraction(1, 6)), 1),
    ],
)
def test_overlapping_groups_with_high_frequency_members(spark, dice, overlap, broad):
    frequencies = [40, 35, 35, 20, 12, *(dice.randint(1, 7) for _ in range(120))]
    groups_by_member = [
        sorted(dice.sample(range(40), frequency)) for frequency in frequencies
    ]
    df = make_df(
        spark,
        "member int, group int",
        [(n, group) for n, groups in enumerate(groups_by_member) for group in groups],
    )
    sizes = Counter(group for groups in groups_by_member for group in groups)
    expected = [
        (a, b, sizes[a], sizes[b], shared)
        for (a, b), shared in Counter(
            pair for groups in groups_by_member for pair in combinations(groups, 2)
        ).items()
        if shared
        >= max(overlap.members, overlap.similarity * (sizes[a] + sizes[b] - shared))
        and min(sizes[a], sizes[b]) >= overlap.group_size
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(find_overlapping_groups(df, overlap, broad)), expected
    )


def test_prunes_pairs_of_larger_groups_sharing_only_high_frequency_members(
    spark, monkeypatch
):
    original_count_pairs = overlap_module._count_pairs
    candidate_counts = []

    def count_pairs_spy(candidates, overlap):
        candidate_counts.append(candidates.count())
        return original_count_pairs(candidates, overlap)

    monkeypatch.setattr(overlap_module, "_count_pairs", count_pairs_spy)
    # All groups share three members. Jaccard similarity is 3/9 for sizes 5 and 7, but only 3/11 for sizes 7 and 7.
    exclusive_members = {
        group: range(4 * group, 4 * group + (4 if group else 2)) for group in range(300)
    }
    df = make_df(
        spark,
        "member int, group int",
        [
            (n, group)
            for group in exclusive_members
            for n in (-1, -2, -3, *exclusive_members[group])
        ],
    )
    pairs_df = find_overlapping_groups(
        df, OverlapThreshold(similarity=Fraction(3, 10), group_size=5), broad=20
    )
    assert_same_rows(
        collect_sorted_rows(pairs_df), [(0, group, 5, 7, 3) for group in range(1, 300)]
    )
    assert candidate_counts == [299]


@pytest.mark.parametrize("broad", [200, 10, 4])
def test_nearest_groups_with_high_frequency_members(spark, dice, broad):
    frequencies = [60, 60, 55, 50, 30, *(dice.randint(1, 7) for _ in range(50))]
    groups_by_member = [
        dice.sample(range(60), frequency) for frequency in frequencies
    ] + [[0, 70, 71]] * 3
    df = make_df(
        spark,
        "member int, group int",
        [(n, group) for n, groups in enumerate(groups_by_member) for group in groups],
    )
    neighbours = defaultdict(list)
    for (group, neighbour), shared in Counter(
        pair for groups in groups_by_member for pair in permutations(groups, 2)
    ).items():
        neighbours[group] += [(-shared, neighbour)] * (shared >= 3)
    expected = [
        (group, neighbour, -shared, rank)
        for group, candidates in neighbours.items()
        for rank, (shared, neighbour) in enumerate(sorted(candidates)[:5], 1)
    ]
    assert_same_rows(
        collect_sorted_rows(find_nearest_groups(df, 5, 3, broad)), expected
    )


def test_candidate_pairs_scale_linearly_with_high_frequency_members(spark):
    def count_candidate_pairs(num_groups: int) -> int:
        df = spark.range(num_groups).selectExpr(
            "explode(array(-1, -2, -3, -4, -5, id DIV 2)) AS member", "id"
        )
        return find_candidate_pairs(df, 5, 3).count()

    assert count_candidate_pairs(2000) < 2.1 * count_candidate_pairs(1000) < 16_000


def test_explode_range_crosses_block_boundaries(spark):
    actual = collect_sorted_rows(
        explode_range(
            make_df(spark, "key string, last long", [("a", 1), ("b", 2049)]), "last"
        )
    )
    assert actual == [("a", 1), *(("b", number) for number in range(1, 2050))]


def edits(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(("crowd", "long"), [(500, 100), (4, 100), (500, 3)])
def test_finds_all_pairs_within_two_edits(spark, dice, crowd, long):
    texts = defaultdict(set)
    for length in [*range(1, 15), 23, 31, 60]:
        original = "".join(dice.choices("abcdé🍜 ", k=length))
        for _ in range(14):
            text = original
            for _ in range(dice.randint(0, 2)):
                position = dice.randint(0, len(text))
                text = (
                    text[:position]
                    + dice.choice(["", "x", "飯"])
                    + text[position + dice.randint(0, 1) :]
                )
            texts[dice.choice(["here", "here", "there"])].add(text)
    texts["chain"] = {f"Noodle Corner No. {dice.randint(0, 9999)}" for _ in range(60)}
    df = make_df(
        spark,
        "scope string, name string",
        [(scope, text) for scope in texts for text in texts[scope]] * 2,
    )
    pairs_df = find_pairs_within_two_edits(df, "scope", "name", crowd, long)
    expected = [
        (scope, *pair, edits(*pair))
        for scope in texts
        for pair in combinations(sorted(texts[scope]), 2)
        if abs(len(pair[0]) - len(pair[1])) <= 2 and edits(*pair) <= 2
    ]
    assert_same_rows(
        [
            (scope, *sorted(pair), distance)
            for scope, *pair, distance in pairs_df.collect()
        ],
        expected,
    )


def test_very_long_strings_are_compared_in_full(spark, dice):
    body = "".join(dice.choices("abcdé ", k=300_000))
    names = {
        "original": f"<{body}>",
        "both ends": f"{body}>!",
        "three edits": f"x{body[:9]}y{body[9:]}z",
    }
    pairs_df = find_pairs_within_two_edits(
        make_df(spark, "scope int, name string", [(0, n) for n in names.values()]),
        "scope",
        "name",
    )
    ((_, *pair, distance),) = pairs_df.collect()
    assert distance == 2 and set(pair) == {names["original"], names["both ends"]}
