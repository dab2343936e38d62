from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
)
from tests.support import collect_sorted_rows
from tiffin.llm.order_minhash import (
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
)

POSITION_BITS = 30


def hash_high_bits(content: bytes) -> int:
    return (xxhash.xxh64_intdigest(content, 42) << POSITION_BITS) % 2**64


def reference_minhash_tuples(
    text: str, k: int, tuple_size: int, num_entries: int
) -> list[tuple[str, ...]]:
    """For each signature entry, return the smallest k-mers under its hash ordering, sorted by text position."""
    occurrences = Counter()
    hashed_kmers = []
    padded_text = f" {text}"
    for position in range(len(padded_text)):
        kmer = padded_text[position : position + k]
        key = hash_high_bits(kmer.encode("utf-32-be"))
        if occurrences[kmer]:
            key = hash_high_bits((key | occurrences[kmer]).to_bytes(8, "little"))
        hashed_kmers.append((position, kmer, key))
        occurrences[kmer] += 1
    ring_offsets = [
        2**63 + entry * 2**64 // num_entries for entry in range(num_entries)
    ]
    smallest_kmers = (
        sorted(hashed_kmers, key=lambda item: (item[2] - offset) % 2**64)[:tuple_size]
        for offset in ring_offsets
    )
    return [
        tuple(kmer for _, kmer, _ in sorted(selected)) for selected in smallest_kmers
    ]


def compute_similarities(
    spark, minhash: OrderMinHash, text: str, other_texts: list[str]
) -> list[float]:
    signatures_df = minhash.with_signatures(
        documents(spark, enumerate([text, *other_texts]))
    )
    similarity = signature_similarity(
        F.lit(signatures_df.filter("doc_id = 0").first().signature), F.col("signature")
    )
    return [
        value
        for _, value in collect_sorted_rows(
            signatures_df.filter("doc_id > 0").select("doc_id", similarity)
        )
    ]


def test_signature_entries_map_one_to_one_to_reference_tuples(spark):
    texts = [
        "",
        "a",
        "abababababab",
        "aaaaaaaabbbbbbbb",
        "bbbbbbbbaaaaaaaa",
        "漢字😀\n漢字",
        generate_text(1, 200),
        generate_text(1, 150),
    ]
    minhash = OrderMinHash(k=3, tuple_size=3, entries=32)
    signatures = (
        minhash.with_signatures(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    entries = [entry for row in signatures for entry in row.signature]
    reference_tuples = [
        kmers for text in texts for kmers in reference_minhash_tuples(text, 3, 3, 32)
    ]
    assert (
        len(set(entries))
        == len(set(reference_tuples))
        == len(set(zip(entries, reference_tuples, strict=True)))
    )


def test_similarity_decreases_with_more_edits(spark):
    words = generate_text(1, 1000).split()
    edited_texts = [
        " ".join("new" if i % interval == 1 else word for i, word in enumerate(words))
        for interval in (1, 50, 10, 4)
    ]
    similarities = compute_similarities(
        spark,
        OrderMinHash(entries=256),
        " ".join(words),
        [*edited_texts, generate_text(2, 1000)],
    )
    assert (
        similarities[0] == 1
        and similarities[-1] < 0.03
        and all(prev > curr for prev, curr in pairwise(similarities))
    )


def test_detects_reordering_and_repetition_unlike_unordered_minhash(spark):
    first_half = generate_text(1, 500)
    second_half = generate_text(2, 500)
    text = f"{first_half} {second_half}"
    swapped = f"{second_half} {first_half}"
    assert (
        compute_similarities(
            spark, OrderMinHash(tuple_size=1, entries=256), text, [swapped]
        )[0]
        > 0.97
    )
    swapped_similarity, doubled_similarity = compute_similarities(
        spark, OrderMinHash(entries=256), text, [swapped, f"{text} {text}"]
    )
    assert swapped_similarity == pytest.approx(
        0.5, abs=0.1
    ) and doubled_similarity == pytest.approx(0.25, abs=0.1)


def test_edge_case_documents_get_one_signature_per_distinct_text_without_python_udfs(
    spark,
):
    rows = make_edge_case_documents()
    signatures_df = OrderMinHash().with_signatures(documents(spark, rows))
    actual = {
        (text or "", hex_signature)
        for text, hex_signature in signatures_df.select(
            "text", signature_to_hex(F.col("signature"))
        ).collect()
    }
    assert signatures_df.count() == len(rows) and not uses_python_udf(signatures_df)
    assert (
        len(actual)
        == len({text or "" for _, text in rows})
        == len({hex_signature for _, hex_signature in actual})
    )
    assert {len(hex_signature) for _, hex_signature in actual} == {64 * 8}


def test_filtering_on_signature_does_not_repeat_kmer_sort(spark):
    signatures_df = OrderMinHash().with_signatures(
        spark.range(3).selectExpr("string(id) AS text")
    )
    for df in (signatures_df, signatures_df.filter("signature[0] > 0")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert (
            plan.count("sort_array(transform(array(codes")
            == plan.count("sort_array(concat(")
            == 1
        )


def test_preserves_input_columns_that_conflict_with_intermediate_columns(spark):
    names = ["row", "codes", "by_kmer", "repeats", "circle"]
    baseline_df = documents(spark, [(1, generate_text(1, 50))])
    conflicting_df = baseline_df.withColumns(
        {name: F.lit(name) for name in [*names, "signature"]}
    )
    actual, expected = (
        OrderMinHash().with_signatures(docs).first()
        for docs in (conflicting_df, baseline_df)
    )
    assert [
        actual[name] for name in names
    ] == names and actual.signature == expected.signature


def test_different_seeds_select_different_kmers(spark):
    docs = documents(spark, [(1, generate_text(1, 1000))])
    signature_a, signature_b = (
        OrderMinHash(seed=seed).with_signatures(docs).first().signature
        for seed in (0, 1)
    )
    assert not set(signature_a) & set(signature_b)


def test_empty_input_returns_no_rows(spark):
    assert OrderMinHash().with_signatures(documents(spark, [])).collect() == []
