import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import make_df, sort_rows, collect_sorted_rows
from tiffin.llm import hamming
from tiffin.llm.queries import near_duplicates
from tiffin.llm.simhash import drop_near_duplicates, near_duplicate_groups

UINT64_MASK = 2**64 - 1


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(column)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_component_roots(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, int]:
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) & UINT64_MASK).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        fingerprint: min(component) for fingerprint, component in components.items()
    }


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, signed(reference_simhash(text))) for doc_id, text in rows
    ]
    roots = reference_component_roots(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return sort_rows(
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(
    spark, nothing_is_small
):
    rows = make_edge_case_documents() + [
        (100 + n, f"{generate_text(1, 600)} {generate_text(n, n % 5)}")
        for n in range(60)
    ]
    actual = collect_sorted_rows(near_duplicate_groups(documents(spark, rows)))
    assert actual == reference_duplicate_groups(rows)
    assert (
        len({fingerprint for _, fingerprint, group_id in actual if group_id == 100}) > 5
    )


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir):
    expected = reference_duplicate_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(corpus_dir, "documents")
        ]
    )
    expected_hex = [
        (doc_id, f"{fingerprint & UINT64_MASK:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert collect_sorted_rows(near_duplicates(spark, corpus_dir)) == expected_hex


def test_splitting_oversized_buckets_preserves_components(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(hamming, "JOINED_BUCKET", 4)
    monkeypatch.setattr(hamming, "SEARCHED_BUCKET", 40)
    monkeypatch.setattr(hamming, "_LINKS_PER_TASK", 200)
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(24, 64), rng.randint(4, 6)))
        for _ in range(900)
    }
    chain = {(1 << 3 * steps) - 1 for steps in range(22)}
    fingerprints = set(
        map(signed, cluster | chain | {rng.getrandbits(64) for _ in range(100)})
    )
    expected = sorted(
        (node, root)
        for node, root in reference_component_roots(fingerprints).items()
        if node != root
    )
    assert (
        collect_sorted_rows(
            hamming.hamming_components(
                make_df(spark, "fingerprint long", zip(fingerprints)), 3
            )
        )
        == expected
    )
    assert len({root for _, root in expected}) > 5


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 3 * 10**10])
def test_key_masks_tolerate_three_bit_flips_and_scale_with_corpus_size(count):
    masks = [mask & UINT64_MASK for mask in hamming.key_masks(count, 3)]
    for bits in combinations(range(64), 3):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(not mask & diff_mask for mask in masks)
    assert count / 2 ** min(mask.bit_count() for mask in masks) <= hamming.JOINED_BUCKET


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, nothing_is_small):
    rows = make_edge_case_documents() + [
        (21, generate_text(1, 900)),
        (20, generate_text(1, 900).upper()),
        (None, generate_text(1, 900)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -3,
        1,
        4,
        5,
        6,
        7,
        7,
        11,
        20,
        2**62,
    ]
