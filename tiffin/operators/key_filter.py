"""Bloom filter pre-filtering by key, so that only candidate rows are shuffled for exact processing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.sources.scratch import materialize

# A filter has at most 2**20 64-bit words regardless of the key count, so it can always be broadcast.
_WORD_BITS = 20

# Enough bits to distinguish billions of keys, while shuffling less data than a full hash.
_HASH_BITS = 40


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter that sets two bits in one word per key. Null is treated as a regular key.

    There are no false negatives. The false positive rate is about 1% at three million keys and over 50% at sixty
    million. The filter is materialized in scratch storage and requires matching key column types in filtered rows.
    """

    columns: list[str]
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, only_repeated: bool = False) -> "KeyFilter":
        """Build a filter from all rows of ``keys``, or only from duplicate keys if ``only_repeated`` is set."""
        hashes = keys.select(_hash_key(keys.columns).alias("hash"))
        if only_repeated:
            hashes = hashes.groupBy("hash").count().filter("count > 1")
        index, mask = _word_index_and_mask(F.col("hash"))
        return cls(
            keys.columns,
            materialize(
                hashes.groupBy(index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
            ),
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._joined(df, "left_semi")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the :meth:`passing` rows and the rest. Rows with the same key go to the same side."""
        return self.passing(df), self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        index, mask = _word_index_and_mask(_hash_key(self.columns))
        might_contain = (F.col("_word") == index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, how)


def _hash_key(columns: list[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _HASH_BITS)


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. ``shiftleft`` uses only the lowest six bits of the shift distance."""
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, offset).cast("int"),
        )
        for offset in (_WORD_BITS, _WORD_BITS + 6)
    )
    return key_hash % 2**_WORD_BITS, first_bit.bitwiseOR(second_bit)
