"""Detect and redact credentials in text using only built-in Spark functions.

A trigram index prefilters the documents for each rule, so its regular expression runs only on possible matches.
A rule with no required trigrams, such as a long hexadecimal number, is evaluated on every document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import let, prefix_scan
from tiffin.llm.corpus import sanitize_text, wrap_in_struct
from tiffin.llm.trigrams import (
    MATCH_ALL,
    bitmap_mask,
    bitmap_block,
    build_index,
    find_candidates,
    build_trigram_query,
)
from tiffin.operators.joins import salted_join
from tiffin.sources.scratch import materialize

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Non-overlapping matches are found left to right, then filtered by length.

    Attributes:
        kind: The name under which matches are reported.
        pattern: A Java regular expression that must not match the empty string.
        group: The capture group containing the secret, or 0 for the whole match. It must end where the match ends,
            so use a lookahead for any required trailing context.
        least_length: The minimum length of a secret, in characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal numbers.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,40}-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule(
        "bearer",
        r"(?i)authorization:\x20*bearer\x20+([A-Za-z0-9+/_.=~-]{16,})",
        group=1,
    ),
    SecretRule(
        "url_password",
        r"://[A-Za-z0-9_.%+-]{1,64}:([A-Za-z0-9_.%+!$*=~-]{3,128})(?=@)",
        group=1,
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (an array of ``kind``, ``start``, ``end``) for every row, including duplicates.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then by rule order; spans
    from different rules may overlap. Null or empty text has no spans, and long text is scanned in full. Other columns
    are ignored, and empty input produces an empty result.

    ``index`` is a precomputed result of ``build_index`` for these documents. If omitted, one is built for these rules.
    With ``whole_matches``, a span covers the whole match, including the name that the secret is assigned to.
    """
    return _with_spans(docs, rules, index, whole_matches).select("row.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each contiguous run of secrets in the text with a placeholder, preserving all rows and columns.

    ``n_chars``, if present, is recomputed from the redacted text. Rows without secrets are unchanged.
    """

    def update_row(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        return row

    redacted = let(
        _redact_spans(sanitize_text("row.text"), F.col("spans"), placeholder),
        update_row,
    )
    row = F.when(F.size("spans") > 0, redacted).otherwise(F.col("row"))
    return _with_spans(docs, rules, None, whole_matches=False).select(
        F.inline(F.array(row))
    )


def _with_spans(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    whole_matches: bool,
) -> DataFrame:
    if not rules:
        raise ValueError("there must be at least one rule")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    df = wrap_in_struct(
        docs, block=bitmap_block(F.col("doc_id")), bit=bitmap_mask(F.col("doc_id"))
    )
    if queries:
        query_trigrams = sorted(
            set().union(*(query.trigrams() for query in queries.values()))
        )
        postings = (
            build_index(docs, query_trigrams)
            if index is None
            else index.filter(F.col("trigram").isin(query_trigrams))
        )
        df = salted_join(
            df, materialize(find_candidates(postings, list(queries.values()))), "block"
        )
    is_candidate = {
        rule: F.expr(f"(candidates[{i}] & bit) != 0") for i, rule in enumerate(queries)
    }

    def find_spans(text: Column) -> Column:
        rule_matches = (
            _matches(text, rule, rank, whole_matches) for rank, rule in enumerate(rules)
        )
        spans_per_rule = (
            F.when(
                is_candidate.get(rule, F.lit(True)),
                F.when(text.rlike(rule.pattern), spans),
            )
            for rule, spans in zip(rules, rule_matches)
        )
        return F.sort_array(F.flatten(F.array_compact(F.array(*spans_per_rule))))[
            "span"
        ]

    return df.select("row", let(sanitize_text("row.text"), find_spans).alias("spans"))


def _matches(text: Column, rule: SecretRule, rank: int, whole_matches: bool) -> Column:
    """Return a rule's spans with sort keys. Spark doesn't return offsets, so they are derived from match and gap lengths."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    ends = prefix_scan(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
        operator.add,
    )
    secrets = F.regexp_extract_all(text, pattern, rule.group).alias("secret")
    captures = (
        F.arrays_zip(secrets, matches.alias("match"))
        if whole_matches
        else F.arrays_zip(secrets)
    )

    def build_sortable_span(capture: Column, end: Column) -> Column:
        secret = capture["secret"]
        start = (end - F.length(capture["match"] if whole_matches else secret)).alias(
            "start"
        )
        span = F.struct(F.lit(rule.kind).alias("kind"), start, end.alias("end")).alias(
            "span"
        )
        return F.when(
            F.length(secret) >= rule.least_length,
            F.struct(start, F.lit(rank).alias("rank"), span),
        )

    return F.array_compact(F.zip_with(captures, ends, build_sortable_span))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with a placeholder, merging adjacent or overlapping ones.

    The text is sliced as a character array to avoid scanning the string for each offset.
    """

    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            start = span["start"]
            return F.when(
                (i == 0) | (start > prev_end),
                F.concat(slice_text(prev_end, start), F.lit(placeholder)),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_segment),
            slice_text(F.array_max(max_ends), F.size(characters)),
        )

    max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.split(text, ""),
        lambda characters: let(max_ends, lambda ends: rebuild_text(characters, ends)),
    )
