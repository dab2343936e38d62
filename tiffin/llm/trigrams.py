"""An inverted trigram index, and translation of regular expressions into Boolean trigram queries.

A text can match ``secret|token`` only if it contains ``sec``, ``ecr``, ``cre`` and ``ret``, or ``tok``, ``oke`` and
``ken`` (Cox, "Regular Expression Matching with a Trigram Index", 2012). Both index and query trigrams are lowercased.

A posting list is a bitmap over document ids, stored in 64-bit blocks. Queries therefore reduce to bitwise AND and OR
within each block, and even the most frequent trigram's posting list is distributed across all tasks.
"""

import re
import warnings
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.corpus import sanitize_text

_BLOCK_BITS = 6
_BYTES_PER_CHUNK = 1024

# A subpattern that expands to more distinct strings than this is treated as matching anything.
_MAX_EXPANSIONS = 16

# Syntax that Python accepts but interprets differently from Java: nested character classes, \v, \0, and flags x and u.
_INCOMPATIBLE_REGEX_SYNTAX = re.compile(
    r"\[\^?\]?(\\.|[^]\\])*\[|&&|\\[v0]|\(\?[a-zA-Z]*[xu]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query that combines ``terms`` with AND if ``needs_all``, else OR. A term is a trigram or a subquery."""

    needs_all: bool
    terms: tuple["str | TrigramQuery", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching ``pattern`` satisfies, or :data:`MATCH_ALL` if none can be derived."""
    if _INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def bitmap_block(doc_id: Column) -> Column:
    """Return a document's bitmap block. Documents with the same id share a bit, and a null id is treated as 0."""
    return F.shiftright(F.coalesce(doc_id.cast("long"), F.lit(0)), _BLOCK_BITS)


def bitmap_mask(doc_id: Column) -> Column:
    """Return the bitmask that selects a document within its block."""
    bit_position = F.coalesce(doc_id.cast("long"), F.lit(0)).bitwiseAND(
        (1 << _BLOCK_BITS) - 1
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position.cast("int"))


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build posting lists over the full text of all documents: ``trigram``, ``block`` and the bitmap ``docs``.

    Persist the full index to serve future patterns, or pass ``trigrams`` to index only what the current patterns need.
    """

    def explode_positions(step: int) -> Column:
        return F.explode(
            F.sequence(
                F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)), F.lit(step)
            )
        )

    doc_id = F.col("doc_id")
    trigram = F.col("trigram")
    # Bytes, unlike characters, can be indexed in constant time.
    lowercase_bytes = F.lower(sanitize_text()).cast("binary")
    occurrences = (
        docs.select(
            bitmap_block(doc_id).alias("block"),
            bitmap_mask(doc_id).alias("bit"),
            lowercase_bytes.alias("bytes"),
        )
        .withColumn("start", explode_positions(_BYTES_PER_CHUNK))
        .selectExpr(
            "block", "bit", f"substring(bytes, start, {_BYTES_PER_CHUNK + 2}) AS bytes"
        )
        .withColumn("start", explode_positions(1))
        .selectExpr("block", "bit", "string(substring(bytes, start, 3)) AS trigram")
    )
    trigram_filter = (
        trigram.rlike(r"\p{ASCII}{3}")
        if trigrams is None
        else trigram.isin(sorted(trigrams))
    )
    return (
        occurrences.filter(trigram_filter)
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("docs"))
    )


def find_candidates(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Evaluate queries on the index, returning each matching ``block`` with ``candidates``, one bitmap per query."""
    if not queries or MATCH_ALL in queries:
        raise ValueError("the index can answer only queries that name a trigram")

    def build_bitmap(term: str | TrigramQuery) -> Column:
        if isinstance(term, str):
            return F.bit_or(
                F.when(F.col("trigram") == term, F.col("docs")).otherwise(0)
            )
        combine = (
            (lambda a, b: a.bitwiseAND(b))
            if term.needs_all
            else (lambda a, b: a.bitwiseOR(b))
        )
        return reduce(combine, map(build_bitmap, term.terms))

    block_candidates = index.groupBy("block").agg(
        F.array(*map(build_bitmap, queries)).alias("candidates")
    )
    return block_candidates.filter(F.exists("candidates", lambda bitmap: bitmap != 0))


def _build_sequence_query(items: Sequence) -> TrigramQuery:
    """Build a query for consecutive regex items. Runs that expand to literals give trigrams; others give subqueries."""
    conditions, run = [], {""}
    for item in items:
        literals = _expand_literals([item])
        if extended_run := _joined(run, literals):
            run = extended_run
            continue
        conditions += [
            _build_literals_query(run),
            MATCH_ALL if literals else _build_item_query(*item),
        ]
        run = literals or {""}
    return _and_query([*conditions, _build_literals_query(run)])


def _build_item_query(opcode, value) -> TrigramQuery:
    match opcode:
        case syntax.SUBPATTERN:
            return _build_sequence_query(value[-1])
        case syntax.BRANCH:
            return _or_query(map(_build_sequence_query, value[1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _build_sequence_query(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _expand_literals(items: Sequence) -> set[str] | None:
    """Return all strings the items can match, lowercased, or None if there are too many or any is non-ASCII."""
    literals = {""}
    for opcode, value in items:
        match opcode:
            case syntax.LITERAL if value < 128:
                choices = [{chr(value).lower()}]
            case syntax.RANGE if value[1] < 128:
                choices = [
                    {chr(code).lower()} for code in range(value[0], value[1] + 1)
                ]
            case syntax.IN:
                choices = [_expand_literals([member]) for member in value]
            case syntax.SUBPATTERN:
                choices = [_expand_literals(value[-1])]
            case syntax.BRANCH:
                choices = [_expand_literals(branch) for branch in value[1]]
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT if value[1] <= _MAX_EXPANSIONS:
                choices = [
                    _expand_literals(list(value[2]) * count)
                    for count in range(value[0], value[1] + 1)
                ]
            case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
                choices = [{""}]
            case _:
                return None
        if None in choices or not (
            literals := _joined(literals, set().union(*choices))
        ):
            return None
    return literals


def _joined(prefixes: set[str], suffixes: set[str] | None) -> set[str] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _build_literals_query(literals: set[str]) -> TrigramQuery:
    return _or_query(
        _and_query(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in sorted(literals)
    )


def _and_query(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return _combine_terms(True, [term for term in terms if term != MATCH_ALL])


def _or_query(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = list(terms)
    return MATCH_ALL if MATCH_ALL in terms else _combine_terms(False, terms)


def _combine_terms(needs_all: bool, terms: list[str | TrigramQuery]) -> TrigramQuery:
    unique_terms = tuple(dict.fromkeys(terms))
    if len(unique_terms) == 1 and isinstance(unique_terms[0], TrigramQuery):
        return unique_terms[0]
    return TrigramQuery(needs_all, unique_terms)
