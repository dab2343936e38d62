"""Document fingerprints by Order MinHash (Marçais et al., Bioinformatics 2019), in built-in functions alone.

Each k-mer is numbered by its occurrence, so repeats count. For each entry of a signature, one ordering of the numbered
k-mers selects the few smallest; they are put back into the order of the text and hashed together. Two texts share an
entry only if they share those k-mers in the same order, so unlike plain MinHash it notices moved passages.

All orderings come from one hash, read as a circle: entry ``j`` measures it from the ``j``-th of evenly spaced points.
The smallest k-mers are then those that follow the point, and one sort of the document serves every entry.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import zero_if_null
from tiffin.llm.arrays import optimizer_barrier, count_below, let
from tiffin.llm.corpus import sanitize_text, wrap_in_struct

# A k-mer is sorted as one long, with a hash in the high bits and the position of its first byte in these low ones.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# K-mers are cut from the text in UTF-32, where finding a code point doesn't mean counting from the start.
_CODE_POINT_BYTES = 4


@dataclass(frozen=True)
class OrderMinHash:
    """The settings of a signature. Only signatures made with the same ones can be compared.

    Attributes:
        k: The code points in a k-mer. One begins at every code point, and the last few are shorter.
        tuple_size: The k-mers whose order makes one entry. 1 gives MinHash over a multiset.
        entries: The length of a signature.
        seed: Chooses the hash.
    """

    k: int = 10
    tuple_size: int = 2
    entries: int = 64
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.entries) < 1:
            raise ValueError("k, tuple_size and entries must be at least 1")

    def with_signatures(self, docs: DataFrame) -> DataFrame:
        """Every row, repeated or not, with the ``signature`` of its whole text in place of any column of that name.

        A signature is an array of ``entries`` integers. Only the text is used, and equal texts have equal signatures.
        A null text is empty, and an empty text has a signature like any other. Time grows as ``n log n`` in a text's
        length. Equal k-mers are numbered from the left. An empty table stays empty.
        """
        codes = F.col("codes")
        by_kmer = F.col("by_kmer")
        repeats = F.col("repeats")
        circle = F.concat(
            F.array_except(by_kmer, repeats), _rehash_by_occurrence(repeats)
        )
        signature = let(
            codes,
            lambda text: let(F.col("circle"), lambda items: self._entries(items, text)),
        )
        # Outside a lambda, an array of longs is sorted by generated code, without boxing. So each sort is its own step.
        return (
            wrap_in_struct(docs, codes=optimizer_barrier(_code_points(sanitize_text())))
            .withColumn(
                "by_kmer",
                optimizer_barrier(F.sort_array(let(codes, self._placed_kmers))),
            )
            .withColumn("repeats", optimizer_barrier(let(by_kmer, _repeated_kmers)))
            .withColumn("circle", optimizer_barrier(F.sort_array(circle)))
            .select(F.col("row").withField("signature", signature).alias("row"))
            .select("row.*")
        )

    def _kmer(self, codes: Column, position: Column) -> Column:
        return F.substring(codes, position, self.k * _CODE_POINT_BYTES)

    def _placed_kmers(self, codes: Column) -> Column:
        seed = [F.lit(self.seed)] if self.seed else []
        positions = F.sequence(F.lit(1), F.length(codes), F.lit(_CODE_POINT_BYTES))
        return F.transform(
            positions,
            lambda at: _pack_item(F.xxhash64(*seed, self._kmer(codes, at)), at),
        )

    def _entries(self, circle: Column, codes: Column) -> Column:
        points = F.lit(
            [(entry << 64) // self.entries - (1 << 63) for entry in range(self.entries)]
        ).cast("array<long>")
        count = F.size(circle)

        def entry(first: Column) -> Column:
            smallest = F.sequence(
                first, first + F.least(count, F.lit(self.tuple_size)) - 1
            )
            positions = F.sort_array(
                F.transform(
                    smallest,
                    lambda at: _unpack_position(circle[at % count]).cast("int"),
                )
            )
            return F.hash(
                F.transform(positions, lambda position: self._kmer(codes, position))
            )

        return F.transform(
            F.transform(points, lambda point: count_below(circle, point)), entry
        )


def signature_similarity(signature: Column, other: Column) -> Column:
    """The share of equal entries, from 0 to 1. It falls as the edit distance of the texts grows."""
    equal = F.zip_with(signature, other, lambda one, two: one == two)
    return F.size(F.array_remove(equal, False)) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """A signature as text, with eight hexadecimal digits per entry."""
    digits = F.transform(
        signature, lambda entry: F.lpad(F.hex(entry.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _code_points(text: Column) -> Column:
    """The text gets a space in front, so that even an empty one has a k-mer."""
    return F.encode(F.concat(F.lit(" "), text), "UTF-32")


def _repeated_kmers(by_kmer: Column) -> Column:
    """Every occurrence of a k-mer but its first, which keeps the k-mer's own hash."""
    return F.filter(
        F.slice(by_kmer, 2, F.size(by_kmer)),
        lambda item, before: by_kmer[before] >= _unpack_hash(item),
    )


def _rehash_by_occurrence(repeats: Column) -> Column:
    """Each repeat hashed anew with its number, which is its place in the run of its equals."""

    def end_of_run(item: Column, at: Column) -> Column:
        return F.when(
            ~_unpack_hash(item).eqNullSafe(_unpack_hash(F.get(repeats, at + 1))), at + 1
        )

    def numbers(ends: Column) -> Column:
        return F.flatten(
            F.transform(
                ends,
                lambda end, run: F.sequence(
                    F.lit(1), end - zero_if_null(F.get(ends, run - 1))
                ),
            )
        )

    # Only an array that is known to hold no null is sorted without boxing.
    def hashed(item: Column, number: Column) -> Column:
        return _pack_item(
            F.xxhash64(_unpack_hash(item).bitwiseOR(number)),
            zero_if_null(_unpack_position(item)),
        )

    return F.zip_with(
        repeats, let(F.array_compact(F.transform(repeats, end_of_run)), numbers), hashed
    )


def _pack_item(hash_value: Column, position: Column) -> Column:
    return F.shiftleft(hash_value, _POSITION_BITS).bitwiseOR(position)


def _unpack_hash(item: Column) -> Column:
    return item.bitwiseAND(F.lit(~_POSITION_MASK).cast("long"))


def _unpack_position(item: Column) -> Column:
    return item.bitwiseAND(F.lit(_POSITION_MASK).cast("long"))
