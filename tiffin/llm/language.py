"""Language identification by rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent letter n-grams of a text, most frequent first. A document's out-of-place distance to a
language is the sum of its n-grams' rank differences between the two profiles. The nearest language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.batches import iter_values, iter_chunk_slices
from tiffin.llm.corpus import sanitize_text, wrap_in_struct
from tiffin.operators.rows import top_per_key
from tiffin.session import task_count
from tiffin.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

MAX_NGRAM_LENGTH = 5
DOCUMENT_PROFILE_SIZE = 300
LANGUAGE_PROFILE_SIZE = 3000

# Limits the size of the model, which every task holds in memory. More distinct labels than this raise an error.
MAX_LANGUAGES = 200

# Text in a known language scores well above this, even a single word. Text in another script scores about 0.
MIN_SCORE = 0.2

# Text that only shares an alphabet with a known language scores up to about 0.4. A few words of a known language
# may score that low too, but a full profile rarely does.
MIN_FULL_PROFILE_SCORE = 0.45

_SPACE_CODE_POINT = ord(" ")
_CODE_POINTS_AT_ONCE = 500_000
_PIECES = 1024
_PREDICTION_TYPE = pa.struct(
    {"language": pa.string(), "score": pa.float64(), "is_full": pa.bool_()}
)

# An n-gram's key is a polynomial hash of its code points, modulo 2^63. The base is odd and exceeds every code point.
_HASH_BASE = np.uint64(1_114_117)


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """Fitted n-gram profiles for a set of languages.

    Attributes:
        languages: Sorted language names.
        ngrams: Sorted keys of the n-grams that appear in any profile.
        ranks: Zero-based rank of each n-gram in each language, or -1 if it is missing from that profile.
        size: Length of a full profile, which is also the penalty for a missing n-gram.
    """

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its text alone, adding or replacing ``lang_pred`` and ``score``.

        The score is ``1 - distance / maximum possible distance``. Ties are broken by language name, ascending. A text
        that is null or has no letters gets ``und`` with score 0, as does every text if the model is empty. Long texts
        are processed in chunks, without truncation. Duplicate rows are preserved, and empty input gives empty output.
        """
        predicted = docs.withColumn("lang_pred", self._verdict())
        return predicted.withColumns(
            {
                "lang_pred": F.col("lang_pred.language"),
                "score": F.col("lang_pred.score"),
            }
        )

    def keep_recognised(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        min_full_profile_score: float = MIN_FULL_PROFILE_SCORE,
    ) -> DataFrame:
        """Filter to rows in a known language, keeping the input columns and setting ``lang`` to the prediction.

        A text with a full profile (about twenty distinct words) must reach ``min_full_profile_score``, which rejects
        encoded data and unknown languages that use the same alphabet. A shorter text only needs ``min_score``.
        """
        threshold = F.when(F.col("verdict.is_full"), min_full_profile_score).otherwise(
            min_score
        )
        return (
            wrap_in_struct(docs, verdict=self._verdict())
            .filter(
                (F.col("verdict.language") != UNDETERMINED_LANGUAGE)
                & (F.col("verdict.score") >= threshold)
            )
            .select(
                F.col("row").withField("lang", F.col("verdict.language")).alias("row")
            )
            .select("row.*")
        )

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the predicted language and score for a single text."""
        return self._nearest_to(_document_profile(text))

    def _nearest_to(self, profile: np.ndarray) -> tuple[str, float]:
        if not len(profile) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        ngram_indices = np.minimum(
            np.searchsorted(self.ngrams, profile), len(self.ngrams) - 1
        )
        ranks = self.ranks[ngram_indices]
        in_profile = (ranks >= 0) & (self.ngrams[ngram_indices] == profile)[:, None]
        out_of_place = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        )
        distances = np.where(in_profile, out_of_place, self.size).sum(axis=0)
        return self.languages[distances.argmin()], 1 - float(distances.min()) / (
            self.size * len(profile)
        )

    def _verdict(self) -> Column:
        @F.arrow_udf("language string, score double, is_full boolean")
        def nearest_language(texts: pa.Array) -> pa.Array:
            profiles = map(_document_profile, iter_values(texts))
            predictions = [
                (*self._nearest_to(profile), len(profile) == DOCUMENT_PROFILE_SIZE)
                for profile in profiles
            ]
            return pa.array(predictions, _PREDICTION_TYPE)

        # Mark the UDF nondeterministic so the optimizer doesn't evaluate it in both a filter and a projection.
        return nearest_language.asNondeterministic()(sanitize_text())


def fit_language_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Fit a profile per ``lang`` from the n-gram counts of the full texts, ignoring rows labelled null or ``und``."""
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    counts = (
        labelled.filter(F.col("lang") != UNDETERMINED_LANGUAGE)
        .mapInArrow(_count_by_language, "lang string, ngram long, count long")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    # Take the top n-grams per hash bucket first, so that no task has to sort all of a language's n-grams.
    salted = counts.withColumn(
        "piece",
        F.pmod(F.xxhash64("ngram"), F.lit(min(task_count(docs.sparkSession), _PIECES))),
    )
    frequency_order = [F.desc("count"), F.asc("ngram")]
    top_per_bucket = top_per_key(
        salted, ["lang", "piece"], frequency_order, size, "rank"
    )
    ranked = materialize(
        top_per_key(top_per_bucket, ["lang"], frequency_order, size, "rank")
    )
    if ranked.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    table = ranked.toArrow()
    languages, language_indices = np.unique(
        table["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(table["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_indices, language_indices] = table["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of a text's n-grams and their counts.

    Words are lowercased runs of letters. An n-gram may include the space before and after its word.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    codes = np.where(is_letter, codes, _SPACE_CODE_POINT)[
        is_letter | np.concatenate(([True], is_letter[:-1]))
    ]
    ngrams, counts = np.unique(_extract_ngram_keys(codes, 0), return_counts=True)
    for start in range(_CODE_POINTS_AT_ONCE, len(codes), _CODE_POINTS_AT_ONCE):
        chunk_ngrams, chunk_counts = np.unique(
            _extract_ngram_keys(codes, start), return_counts=True
        )
        ngrams, merged_indices = np.unique(
            np.concatenate([ngrams, chunk_ngrams]), return_inverse=True
        )
        counts = np.bincount(
            merged_indices, np.concatenate([counts, chunk_counts])
        ).astype(np.int64)
    return ngrams, counts


def _document_profile(text: str) -> np.ndarray:
    ngrams, counts = count_ngrams(text)
    sort_keys = np.arange(len(counts)) - counts * len(counts)
    return ngrams[np.sort(sort_keys)[:DOCUMENT_PROFILE_SIZE] % len(counts)]


def _extract_ngram_keys(codes: np.ndarray, start: int) -> np.ndarray:
    """Return the keys of the n-grams that start in one chunk of the text. Short n-grams have the smallest keys."""
    chunk = codes[start : start + _CODE_POINTS_AT_ONCE + MAX_NGRAM_LENGTH - 1].astype(
        np.uint64
    )
    is_letter = chunk != _SPACE_CODE_POINT
    keys = chunk
    is_valid = np.arange(len(chunk)) < _CODE_POINTS_AT_ONCE
    keys_by_length = [keys[is_valid & is_letter]]
    for offset in range(1, MAX_NGRAM_LENGTH):
        keys = keys[:-1] * _HASH_BASE + chunk[offset:]
        is_valid = is_valid[:-1]
        keys_by_length.append(keys[is_valid])
        is_valid = is_valid & is_letter[offset:]
    return np.concatenate(keys_by_length).view(np.int64) & (2**63 - 1)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk_slice in iter_chunk_slices(texts):
                ngrams, counts = count_ngrams(" ".join(texts[chunk_slice].to_pylist()))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )
