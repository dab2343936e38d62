import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    deserialize_token_ids,
    make_edge_case_documents,
    reference_token_ids,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_rows
from tiffin.llm import perfect_hash
from tiffin.llm.queries import stored_tokens
from tiffin.llm.settings import STORE_VOCABULARY, TRAINING_VOCABULARY
from tiffin.llm.token_files import TokenFiles
from tiffin.llm.token_store import TokenStore
from tiffin.llm.tokens import Vocabulary


@pytest.mark.parametrize("count", [1, 2, 3, 4, 17, 50_000])
def test_perfect_hash_fills_each_slot_exactly_once(count):
    keys = np.stack([np.arange(count) // 3, np.arange(count) % 3], axis=1).astype(
        np.uint64
    )
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, count)], count
    )
    assert sorted(slots) == list(range(count))


def test_edge_case_documents_round_trip_in_order_and_by_key(
    spark, nothing_is_small, vocabulary, tmp_path
):
    rows = make_edge_case_documents() + [(8, f"version {n % 20}") for n in range(60)]
    store = TokenStore(spark, str(tmp_path)).write(documents(spark, rows), vocabulary)
    stored_rows = store.look_up(store.keys()).orderBy("start").collect()

    expected = Counter(
        (doc_id, tuple(reference_token_ids(text))) for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, tuple(deserialize_token_ids(row.token_ids)))
            for row in stored_rows
        )
        == expected
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    assert [row["copy"] for row in stored_rows if row.doc_id == 8] == list(range(60))

    shards = sorted(tmp_path.glob("shards/*.ids"))
    payload = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 3 and payload.tolist() == [
        token for row in stored_rows for token in deserialize_token_ids(row.token_ids)
    ]

    files = TokenFiles.open(str(tmp_path))
    assert all(
        files.get(row.doc_id, row["copy"]).tolist()
        == deserialize_token_ids(row.token_ids)
        for row in stored_rows
    )
    assert (
        all(files.get(missing_id) is None for missing_id in (0, *range(100, 200)))
        and files.get(4, copy=1) is None
    )
    lookup_keys_df = make_df(spark, "doc_id long", [(4,), (4,), (99,)])
    assert collect_sorted_rows(store.look_up(lookup_keys_df), "doc_id", "n_tokens") == [
        (4, 2)
    ]


def test_stores_token_ids_wider_than_16_bits(spark, tmp_path):
    wide_vocabulary = Vocabulary(spark, TRAINING_VOCABULARY, end_id=70_000)
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, [(1, "a b")]), wide_vocabulary
    )
    assert store.files().get(1).tolist() == [*reference_token_ids("a b")[:-1], 70_000]


def test_write_rejects_non_empty_directory(spark, vocabulary, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        TokenStore(spark, str(tmp_path)).write(documents(spark, [(1, "a")]), vocabulary)


def test_stored_tokens_query_matches_reference_encoding(spark, corpus_dir):
    rows = sorted(
        read_table_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    )
    encoded = [
        np.array(reference_token_ids(row["text"], STORE_VOCABULARY), "<u4")
        for row in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    assert collect_sorted_rows(stored_tokens(spark, corpus_dir)) == expected
