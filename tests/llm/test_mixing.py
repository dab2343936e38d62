from collections import Counter
from itertools import count

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    reference_token_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tiffin.llm.mixing import MixtureLevel, Mixture, MixtureConfig
from tiffin.llm.queries import mixing_schedule
from tiffin.llm.settings import DOMAIN_WEIGHTS

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, size long"
LEVELS = [MixtureLevel("lang", {"en": 3, "fr": 1, "xx": 0}), MixtureLevel("source")]


def make_mixture(spark, rows, **config_kwargs) -> Mixture:
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows).repartition(3))
    return Mixture(docs, MixtureConfig(LEVELS, **config_kwargs), F.col("size"))


def spark_hash(*values: int | str) -> int:
    state = 42
    for value in values:
        data = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return (state + 2**63) % 2**64 - 2**63


def reference_sample_within_budget(rows: list[tuple], budget: int, seed: int):
    for epoch in count():
        for doc_id, *_, size in sorted(
            rows, key=lambda row: spark_hash(seed, epoch, spark_hash(*row[:2]))
        ):
            if size > budget:
                return
            budget -= size
            yield doc_id, epoch


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        (80, [30, 30, 10, 10, 0]),
        (400, [50, 250, 50, 50, 0]),
        (1001, [50, 400, 275, 276, 0]),
        (10**15, [50, 400, 1000, 1000, 0]),
    ],
    ids=["by weight", "a sibling makes up", "then the other language", "all there is"],
)
def test_leaf_budgets_match_hand_computed_values(spark, tokens, expected):
    available_tokens = [
        ("en", "a", 25),
        ("en", "b", 200),
        ("fr", "a", 500),
        ("fr", "b", 500),
        ("xx", "a", 500),
    ]
    leaves_df = make_mixture(
        spark,
        [(n, "", *leaf) for n, leaf in enumerate(available_tokens)],
        tokens=tokens,
        max_epochs=2,
    ).leaves
    assert [leaf.budget for leaf in leaves_df.orderBy("path").collect()] == expected


def test_each_leaf_samples_longest_shuffled_prefix_within_budget(
    spark, nothing_is_small
):
    rows = [
        (
            n,
            f"t{n}",
            "fr" if n % 11 == 0 else "en",
            "hot" if n % 9 else "rare",
            1 + n % 17,
        )
        for n in range(6000)
    ]
    mixture = make_mixture(spark, rows, tokens=40_000, max_epochs=2.5, seed=7)
    expected = [
        sample
        for leaf in mixture.leaves.collect()
        for sample in reference_sample_within_budget(
            [row for row in rows if list(row[2:4]) == leaf.path], leaf.budget, 7
        )
    ]
    assert collect_sorted_rows(mixture.schedule(), "doc_id", "epoch") == sorted(
        expected
    )
    assert collect_sorted_rows(mixture.documents(), "doc_id") == sorted(
        (doc_id,) for doc_id, _ in expected
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_preserves_columns_for_edge_case_rows(spark):
    sampled_rows = [
        (None, None, None, None, 5),
        (1, "", "en", None, 5),
        (1, "", "en", None, 5),
        (2, "a", "en", None, None),
    ]
    mixed_df = make_mixture(
        spark,
        [*sampled_rows, (3, "b", "fr", "no tokens", -4)],
        tokens=1000,
        max_epochs=2,
    ).documents()
    assert Counter(row[:5] for row in mixed_df.collect()) == Counter(sampled_rows * 2)
    assert (
        mixed_df.columns
        == with_conflicting_columns(make_df(spark, DOCS_SCHEMA, [])).columns
    )


def test_mixing_schedule_matches_domain_weights(spark, corpus_dir):
    token_counts = {
        row["doc_id"]: len(reference_token_ids(row["text"]))
        for row in read_table_rows(corpus_dir, "documents")
    }
    samples = mixing_schedule(spark, corpus_dir).collect()
    total_tokens = sum(sample.n_tokens for sample in samples)
    assert (
        all(sample.n_tokens == token_counts[sample.doc_id] for sample in samples)
        and 0.9 < total_tokens / sum(token_counts.values()) <= 1
    )
    for domain, weight in DOMAIN_WEIGHTS.items():
        assert sum(
            sample.n_tokens for sample in samples if sample.domain == domain
        ) / total_tokens == pytest.approx(weight, abs=0.02)
