import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    deserialize_token_ids,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows
from tiffin.llm.packing import BestFitPacker, pack_documents, assemble_sequences
from tiffin.llm.queries import packed_pieces


def get_sequence_lengths(chunks) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = []
    for _, sequence_chunks in groupby(
        sorted(chunks, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        offsets, lengths = zip(
            *((chunk.offset, chunk.length) for chunk in sequence_chunks)
        )
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_sequence(capacity):
    rng = random.Random(capacity)
    packer = BestFitPacker(capacity)
    remaining_capacity = {}
    for length in (rng.randint(1, capacity) for _ in range(500)):
        best_fit = min(
            (
                remaining
                for remaining in remaining_capacity.values()
                if remaining >= length
            ),
            default=capacity,
        )
        sequence_id, offset = packer.place(length)
        assert (
            remaining_capacity.get(sequence_id, capacity)
            == best_fit
            == capacity - offset
        )
        remaining_capacity[sequence_id] = best_fit - length


def test_packs_every_token_of_edge_case_documents_exactly_once(spark, vocabulary):
    rows = make_edge_case_documents()
    chunks = pack_documents(
        documents(spark, rows), vocabulary, capacity=100, docs_per_shard=4
    ).collect()
    expected = Counter(
        (doc_id, start, len(token_ids), tuple(token_ids[start : start + 100]))
        for doc_id, token_ids in (
            (doc_id, reference_token_ids(text)) for doc_id, text in rows
        )
        for start in range(0, len(token_ids), 100)
    )
    assert (
        Counter(
            (
                row.doc_id,
                row.start,
                row.doc_tokens,
                tuple(deserialize_token_ids(row.token_ids)),
            )
            for row in chunks
        )
        == expected
    )
    assert max(get_sequence_lengths(chunks)) == 100


def test_packs_chunks_using_best_fit_decreasing(spark, vocabulary):
    rows = [(num_tokens, " a" * (num_tokens - 1)) for num_tokens in (2, 3, 4, 6, 7, 9)]
    sequences_df = assemble_sequences(
        pack_documents(documents(spark, rows), vocabulary, capacity=10),
        pad_id=9,
        capacity=10,
    )
    token_id = reference_token_ids(" a")[0]
    assert [
        (row.doc_ids, deserialize_token_ids(row.token_ids))
        for row in sequences_df.orderBy("sequence_id").collect()
    ] == [
        ([9], [token_id] * 8 + [1, 9]),
        ([7, 3], [token_id] * 6 + [1] + [token_id] * 2 + [1]),
        ([6, 4], [token_id] * 5 + [1] + [token_id] * 3 + [1]),
        ([2], [token_id, 1]),
    ]


def test_packing_is_independent_of_partitioning_and_spreads_duplicates_across_shards(
    spark, vocabulary
):
    docs = documents(spark, [(n, generate_text(n, n)) for n in range(60)])
    partitioned_rows, coalesced_rows = (
        collect_sorted_rows(pack_documents(df, vocabulary, 64, docs_per_shard=20))
        for df in (docs, docs.coalesce(1))
    )
    assert partitioned_rows == coalesced_rows
    duplicate_chunks = pack_documents(
        documents(spark, [(1, "same")] * 119), vocabulary, docs_per_shard=30
    ).collect()
    assert max(Counter(row.sequence_id % 4 for row in duplicate_chunks).values()) <= 32


def test_packed_pieces_covers_corpus_with_little_padding(spark, corpus_dir):
    token_ids = {
        row["doc_id"]: np.array(reference_token_ids(row["text"]), "<u4")
        for row in read_table_rows(corpus_dir, "documents")
    }
    chunks = packed_pieces(spark, corpus_dir).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    sequence_lengths = get_sequence_lengths(chunks)
    assert (
        sum(sequence_lengths)
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
