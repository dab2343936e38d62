"""Text tokenization with a ``tokenizers`` vocabulary.

Most words in a corpus repeat, so each Python worker splits texts at the tokenizer's own word boundaries, encodes only
unseen words, and serves the rest from a bounded cache. The ids are the same as when encoding the whole text.
"""

import os
from collections.abc import Iterator
from itertools import batched
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Operators output token ids as the bytes of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_BYTES = 32 * 1024 * 1024
_WORDS_AT_ONCE = 500_000
_WORDS_PER_CALL = 512

# The cache has 2^22 hash slots. The hash multiplies a word's prefix and suffix by two arbitrary odd constants.
_SLOT_BITS = 22
_HEAD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TAIL_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)

# Word-level encoding is enabled only if it produces the same ids for this text as whole-text encoding.
_PROBE_TEXT = "It's  a test,really!\n\nOf 1234 (odd) words.\tNo-one's x.\ny \n z \xa0 é ΟΔΟΣ. é ́ 漢字  "


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_VISIBLE = _byte_mask(bytes(range(0x21, 0x7F)))
_LETTER = _byte_mask(bytes(code for code in range(0x80) if chr(code).isalpha()))
_PUNCTUATION = _byte_mask(b'!"#$%&()*+,-./:;?@')
_WHITESPACE = _byte_mask(b" \t\r\n")
# All non-ASCII whitespace starts with one of the four excluded lead bytes.
_VISIBLE_LEAD_BYTE = _VISIBLE | _byte_mask(
    bytes(set(range(0xC2, 0xF5)) - {0xC2, 0xE1, 0xE2, 0xE3})
)


class Vocabulary:
    """A tokenizer definition, read once and broadcast, and the EOS token id that ends each document.

    A relative ``file`` is resolved against the directory in the ``TOKENIZER_DIR`` environment variable.

    By default, a special token in a text, such as ``<|endoftext|>``, is encoded as that token's id. With
    ``specials_as_text`` it is encoded as plain text. Enable this if ``end_id`` is a special token, so that input text
    cannot inject a document boundary.

    Attributes:
        compact_type: The narrowest dtype that fits every token id, used for files and shuffles.
    """

    def __init__(
        self,
        spark: SparkSession,
        file: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        definition = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file).read_text(
            encoding="utf-8"
        )
        max_id = max(
            end_id, *tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        )
        self.end_id = end_id
        self._specials_as_text = specials_as_text
        self.compact_type = np.dtype("<u2") if max_id < 2**16 else TOKEN_ID_DTYPE
        # Workers cache broadcast values across tasks, so the encoder attached to this one is reused too.
        self._shared = spark.sparkContext.broadcast(
            SimpleNamespace(definition=definition, encoder=None)
        )

    def encode_documents(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode texts in chunks, yielding each chunk's input slice, token ids (including EOS) and per-text offsets."""
        for chunk in iter_chunk_slices(texts):
            ids, offsets = self._encoder().encode(texts[chunk])
            yield chunk, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text, excluding the EOS token."""
        counts = np.zeros(len(texts), np.int64)
        for chunk in iter_chunk_slices(texts):
            counts[chunk] = np.diff(self._encoder().encode(texts[chunk])[1])
        return counts

    def document_tokens(self, text: Column) -> Column:
        """Return a text's token count, including the EOS token. Null text is treated as empty."""

        @F.arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(self.count(texts) + 1)

        return count_tokens(F.coalesce(text, F.lit("")))

    def _encoder(self) -> "WordEncoder":
        shared = self._shared.value
        if shared.encoder is None:
            shared.encoder = WordEncoder(
                shared.definition, self.compact_type, self._specials_as_text
            )
        return shared.encoder


class WordEncoder:
    """Encodes texts, caching the token ids of previously seen words."""

    def __init__(
        self,
        definition: str,
        id_dtype: np.dtype,
        specials_as_text: bool = False,
        remembered_words: int = _MAX_CACHED_WORDS,
    ):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._words = pa.array([b""])
        self._ids = np.empty(0, id_dtype)
        self._bounds = np.zeros(2, np.int64)
        self._latest_in_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        probe = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
        word_level_ids, _ = self._encode_each(
            to_binary_array(probe, np.r_[0, _find_word_boundaries(probe), len(probe)])
        )
        self._by_word = (
            word_level_ids.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Texts must not be null."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        blocks = (
            boundaries[start : start + _WORDS_AT_ONCE + 1]
            for start in range(0, len(boundaries), _WORDS_AT_ONCE)
        )
        ids, lengths = zip(
            *(
                self._look_up(data[block[0] : block[-1]], block - block[0])
                for block in blocks
            )
        )
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(lengths))[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _look_up(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words delimited by ``boundaries``, and the token count of each word."""
        indices = self._number(
            to_binary_array(data, boundaries), _hash_words(data, boundaries)
        )
        starts = self._bounds[indices]
        lengths = self._bounds[indices + 1] - starts
        return self._ids[concat_ranges(starts, lengths)], lengths

    def _number(self, words: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any word not found through its hash slot.

        A full cache evicts its newer half, since frequent words tend to appear early.
        """
        num_retained = len(self._words)
        while (
            num_retained > self._remembered_words
            or self._words[:num_retained].nbytes > _MAX_CACHED_BYTES
        ):
            num_retained //= 2
        indices = np.minimum(self._latest_in_slot[slots], num_retained - 1)
        misses = np.flatnonzero(
            pc.not_equal(words, self._words.take(indices)).to_numpy(
                zero_copy_only=False
            )
        )
        new_words = words.take(misses).dictionary_encode()
        ids, lengths = self._encode_each(new_words.dictionary)
        self._words, self._ids, self._bounds = (
            pa.concat_arrays([self._words[:num_retained], new_words.dictionary]),
            np.concatenate([self._ids[: self._bounds[num_retained]], ids]),
            np.concatenate(
                [
                    self._bounds[:num_retained],
                    self._bounds[num_retained] + lengths_to_offsets(lengths),
                ]
            ),
        )
        indices[misses] = self._latest_in_slot[slots[misses]] = (
            num_retained + new_words.indices.to_numpy()
        )
        return indices

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [self._ids[:0]], [self._bounds[:0]]
        for batch in batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._ids.dtype))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(lengths)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find UTF-8 byte offsets that no token spans: the start of a whitespace run, its last space, and word ends."""
    positions = np.flatnonzero(data[1:] <= ord("@")) + 1
    prev_byte = data[positions - 1]
    curr_byte = data[positions]
    next_byte = data[np.minimum(positions + 1, len(data) - 1)]
    starts_whitespace = _WHITESPACE[curr_byte] & _VISIBLE[prev_byte]
    ends_whitespace = (curr_byte == ord(" ")) & _VISIBLE_LEAD_BYTE[next_byte]
    return positions[
        starts_whitespace
        | ends_whitespace
        | (_PUNCTUATION[curr_byte] & _LETTER[prev_byte])
    ]


def _hash_words(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash the first and last eight bytes of each word to a cache slot."""
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    widths = np.minimum(np.diff(boundaries), 8)
    mask = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)[
        widths
    ]
    hashes = (windows[boundaries[:-1]] & mask) * _HEAD_FACTOR + (
        windows[boundaries[1:] - widths] & mask
    ) * _TAIL_FACTOR
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
