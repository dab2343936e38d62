"""Near-duplicate detection using SimHash (Charikar, STOC 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected component forms a
group. Exact duplicates share a fingerprint, and only distinct fingerprints are compared.

Null, empty or blank text has fingerprint 0 and is linked like any other. Long texts are never truncated.
Columns other than ``doc_id`` and ``text`` may have any name, and empty input produces an empty result.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.batches import iter_values
from tiffin.llm.corpus import select_id_and_text, sanitize_text, wrap_in_struct
from tiffin.llm.hamming import hamming_components
from tiffin.operators.joins import salted_join
from tiffin.operators.rows import first_per_key, ascending_nulls_last
from tiffin.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Matches about 64 kB of text, extended to the end of a word.
_PASSAGE_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than ``shingle_words`` is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _majority_bits(_iter_shingles(text, shingle_words))
            for text in iter_values(texts)
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return simhash(F.coalesce(text, F.lit("")).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in the group) for every row of ``docs``.

    Duplicate rows are kept. The minimum ignores nulls, so ``component_id`` is null only if every ID in the group is null.
    """
    fingerprints = materialize(
        _fingerprint_documents(docs, shingle_words).drop("text_hash")
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    components = materialize(_with_component_roots(distinct_fingerprints, max_distance))
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    labels = salted_join(
        components.select("fingerprint", "root"), component_ids, "root", "inner"
    ).drop("root")
    return salted_join(fingerprints, labels, "fingerprint", "inner")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ID (nulls last) in each near-duplicate group, preserving all columns.

    Ties are broken by text hash, then by the remaining columns. Identical rows are deduplicated.
    """
    sort_order = ascending_nulls_last(["doc_id", "text_hash"])
    distinct_fingerprints = first_per_key(
        _fingerprint_documents(docs, shingle_words), ["fingerprint"], sort_order
    )
    representatives = first_per_key(
        _with_component_roots(distinct_fingerprints, max_distance), ["root"], sort_order
    )
    keys = materialize(
        representatives.select(_row_key(F.col("text_hash")).alias("key"))
    )
    matched_docs = salted_join(
        wrap_in_struct(docs, key=_row_key(F.xxhash64(sanitize_text()))),
        keys,
        "key",
        "left_semi",
    )
    tiebreaker = F.col("row").withField("text", F.isnull("row.text")).cast("string")
    return first_per_key(matched_docs, ["key"], [tiebreaker]).select("row.*")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    text = F.col("text")
    return select_id_and_text(docs).select(
        "doc_id",
        fingerprint(text, shingle_words).alias("fingerprint"),
        F.xxhash64(text).alias("text_hash"),
    )


def _with_component_roots(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's connected component. Input fingerprints must be distinct."""
    materialized = materialize(distinct_fingerprints)
    roots = hamming_components(materialized.select("fingerprint"), max_distance).toDF(
        "fingerprint", "root"
    )
    return materialized.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _row_key(text_hash: Column) -> Column:
    return F.concat_ws(":", F.col("doc_id").cast("long"), text_hash)


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield the text's word shingles, one list per passage."""
    overlap, word_count = [], 0
    for passage in _PASSAGE_PATTERN.finditer(text):
        words = overlap + passage[0].lower().split()
        word_count += len(words) - len(overlap)
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
        yield list(
            map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
        )
    if 0 < word_count < shingle_words:
        yield [b" ".join(overlap)]


def _majority_bits(shingle_batches: Iterator[list[bytes]]) -> bytes:
    bit_counts, hash_count = np.zeros(64, np.int64), 0
    for shingles in shingle_batches:
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles],
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        hash_count += len(hashes)
    return np.packbits(2 * bit_counts > hash_count).tobytes()
