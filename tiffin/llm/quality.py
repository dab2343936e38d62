"""Score text quality by comparing compressed sizes under Zstandard dictionaries trained on good and on bad text.

A text's *margin* is the number of bytes the good dictionary saves over the bad one, per input byte. Texts are compressed
in short passages, because on long input the compressor would rely on earlier input instead of the dictionary.

Isotonic regression calibrates the margin to a probability. It is fitted on out-of-fold margins, so there is one pair of
dictionaries for each fold of the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.batches import iter_values
from tiffin.llm.corpus import select_id_and_text, sanitize_text
from tiffin.operators.rows import first_per_key

# Training sample limits: the number of labelled documents, and of evenly spaced passages per document.
SAMPLE_DOCS = 12_000
SAMPLE_PASSAGES = 4

PASSAGE_BYTES = 512
DICTIONARY_BYTES = 64 * 1024
QUALITY_THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_FOLDS = 3
_ROUNDING_TOLERANCE = 1e-9


class DictionaryPair:
    """Compressors for a good-text and a bad-text dictionary. An empty dictionary is equivalent to no dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self._good, self._bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            )
            for content in (good, bad)
        )

    def margin(self, passages: Sequence[bytes]) -> float:
        """Return the bytes saved by the good dictionary over the bad one per input byte, or 0 for empty input."""
        bytes_saved = sum(
            len(self._bad.compress(passage)) - len(self._good.compress(passage))
            for passage in passages
        )
        return bytes_saved / max(sum(map(len, passages)), 1)


@dataclass(frozen=True)
class QualityModel:
    """Per-fold (good, bad) dictionaries and the calibration curve that maps their mean margin to a probability."""

    dictionaries: list[tuple[bytes, bytes]]
    curve: list[tuple[float, float]]

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good. Null or empty text is scored with a margin of 0."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            pairs = [DictionaryPair(*pair) for pair in self.dictionaries]
            margins = [
                fmean(pair.margin(chunks) for pair in pairs)
                for chunks in map(_split_passages, iter_values(texts))
            ]
            return pa.array(np.interp(margins, *zip(*self.curve)))

        return quality_score(F.coalesce(text, F.lit("")).cast("binary"))

    def classify(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 if ``score >= threshold``.

        Scores depend only on the full text, so identical texts tie. Duplicate rows are kept, and empty input stays empty.
        """
        scored = docs.withColumn("score", self.score(sanitize_text()))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Up to ``sample_docs`` documents are sampled by ID hash. Other label values are ignored, an ID with both labels is
    treated as bad, and duplicate IDs count once. If there are no labels, every score is 0.5.
    """
    rows = (
        _sample_labelled_docs(docs, labels, sample_docs)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )

    def train_for_fold(quality: int, held_out_fold: int) -> bytes:
        return _train_dictionary(
            [
                row
                for row in rows
                if row["quality"] == quality and row["fold"] != held_out_fold
            ]
        )

    dictionaries = [
        (train_for_fold(1, fold), train_for_fold(0, fold)) for fold in range(_FOLDS)
    ]
    pairs = [DictionaryPair(*pair) for pair in dictionaries]
    examples = [
        (pairs[row["fold"]].margin(row["passages"]), row["quality"] == 1)
        for row in rows
    ]
    return QualityModel(dictionaries, _fit_isotonic_curve(examples))


def _split_passages(text: bytes) -> list[bytes]:
    """Split the full text into passages of roughly equal length."""
    count = -(-len(text) // PASSAGE_BYTES)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_docs: int
) -> DataFrame:
    """Sample labelled documents, selecting IDs first to avoid shuffling unused text. Identical texts share a fold."""
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_docs)
    )
    count = (
        f"least({SAMPLE_PASSAGES}, greatest(ceil(length(bytes) / {PASSAGE_BYTES}), 1))"
    )
    passage = f"substring(bytes, length(bytes) * n DIV {count} + 1, least(length(bytes) DIV {count}, {PASSAGE_BYTES}))"
    sampled_passages = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("bytes", F.col("text").cast("binary"))
        .selectExpr(
            "doc_id",
            "quality",
            f"pmod(xxhash64(bytes), {_FOLDS}) AS fold",
            f"transform(sequence(0, {count} - 1), n -> {passage}) AS passages",
        )
    )
    return first_per_key(
        sampled_passages, ["doc_id"], [F.asc("passages"), F.asc("fold")]
    )


def _train_dictionary(rows: list[dict]) -> bytes:
    """Train a dictionary on deduplicated passages, so that a heavily duplicated document can't dominate it."""
    passages = list(
        dict.fromkeys(passage for row in rows for passage in row["passages"] if passage)
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, passages, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data, so fall back to using the raw text as the dictionary.
        return b"".join(passages)[:DICTIONARY_BYTES]


def _fit_isotonic_curve(
    examples: list[tuple[float, bool]],
) -> list[tuple[float, float]]:
    """Fit (margin, probability) points with the pool adjacent violators algorithm.

    A logistic curve fits worse, since repetitive bad text has margins near 0 while other bad text is far below. Labels
    are smoothed and the curve is extended to 0 and 1 beyond the examples, so a higher margin always scores higher.
    """
    smoothing, pools = 1 / (len(examples) + 2), []
    for margin, is_good in sorted(
        examples, key=lambda example: (example[0], not example[1])
    ):
        margin_sum, label_sum, count = (
            margin,
            1 - smoothing if is_good else smoothing,
            1,
        )
        while pools and pools[-1][1] * count >= label_sum * pools[-1][2] * (
            1 - _ROUNDING_TOLERANCE
        ):
            margin_sum, label_sum, count = np.add(
                (margin_sum, label_sum, count), pools.pop()
            ).tolist()
        pools.append((margin_sum, label_sum, count))
    points = [
        (margin_sum / count, label_sum / count)
        for margin_sum, label_sum, count in pools
    ] or [(0.0, 0.5)]
    return [(points[0][0] - 1, 0.0), *points, (points[-1][0] + 1, 1.0)]
