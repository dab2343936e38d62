"""All credentials in these tests are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
    read_table_rows,
)
from tests.support import sort_rows, collect_sorted_rows
from tiffin.llm.queries import secret_findings
from tiffin.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from tiffin.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    find_candidates,
    build_trigram_query,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
TEXTS_WITH_SECRETS = [
    f'😀İ Token = "{HEX}" and API_KEY: abcdef, apikey=short',
    f"x{ACCESS}y {ACCESS[:-1]} {HEX[:23]} {HEX[:24]}",
    "secret=token: abcdefgh passwd':'hunter2'",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    f"ghp_{'X' * 36} xoxb-{'1-' * 6} sk_live_{'Y' * 16} AIza{'Z' * 35}",
    f"eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9} Authorization: Bearer {'t' * 20} db://user:madeup@host",
    f"{'x' * 1020} password=across_a_stretch {generate_text(1, 20_000)} passwd=at_the_end",
    "token=abcdefg é " * 3000,
]


def reference_spans(text: str | None, rules=RULES, whole_matches=False) -> list[tuple]:
    matches = [
        (match.start(group), rule_index, (rule.kind, *match.span(group)))
        for rule_index, rule in enumerate(rules)
        for group in [0 if whole_matches else rule.group]
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    ]
    return [span for *_, span in sorted(matches)]


def collect_spans(findings_df) -> list[tuple]:
    return sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in findings_df.collect()
    )


def matches_query(query: TrigramQuery, text: str) -> bool:
    term_matches = (
        term in text.lower() if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_builds_expected_trigram_queries():
    assert build_trigram_query("Abcd.*xyz") == TrigramQuery(
        True, (TrigramQuery(True, ("abc", "bcd")), TrigramQuery(True, ("xyz",)))
    )
    assert build_trigram_query("ab[cd]") == TrigramQuery(
        False, (TrigramQuery(True, ("abc",)), TrigramQuery(True, ("abd",)))
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)*", "a[^b]c", r"\p{L}abc", "[a[b]]cd", "(?iu)secret", "éèê"],
)
def test_patterns_without_required_trigram_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)

    def generate_pattern(depth: int) -> str:
        parts = ["a", "ab", "Ba", "abc", "[ab]", "[a-c]", "[^a]", ".", "(?=a)b", r"\bc"]
        if depth:
            parts += [
                f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})",
                f"(?i:{generate_pattern(depth - 1)})",
            ] * 2
        quantifiers = ["", "", "", "", "?", "+", "*", "{2}", "{2,}", "{1,3}?"]
        return "".join(
            rng.choice(parts) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 3))
        )

    texts = ["".join(rng.choices("aabbcB ", k=10)) for _ in range(200)]
    queries = {
        pattern: build_trigram_query(pattern)
        for pattern in (generate_pattern(1) for _ in range(1000))
    }
    assert sum(query != MATCH_ALL for query in queries.values()) > 200
    assert all(
        matches_query(query, text)
        for pattern, query in queries.items()
        for text in texts
        if re.search(pattern, text)
    )


def test_only_documents_with_all_trigrams_are_candidates(spark):
    docs_df = documents(
        spark,
        [
            (0, "a TOKEN"),
            (1, "tok oke"),
            (63, "ken oke tok"),
            (64, "nothing"),
            (130, "token"),
        ],
    )
    candidates_df = find_candidates(
        build_index(docs_df), [build_trigram_query("token")]
    )
    assert collect_sorted_rows(candidates_df) == [
        (0, [1 - 2**63]),
        (2, [4]),
    ] and not uses_python_udf(candidates_df)


def test_spans_match_reference_scan(spark, nothing_is_small):
    rows = make_edge_case_documents() + [
        (doc_id, text) for text in TEXTS_WITH_SECRETS for doc_id in (None, -len(text))
    ]
    findings_df = find_secrets(documents(spark, rows))
    assert collect_spans(findings_df) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert {
        span[0] for text in TEXTS_WITH_SECRETS for span in reference_spans(text)
    } == {rule.kind for rule in RULES}
    assert not uses_python_udf(findings_df)


def test_prebuilt_index_supports_new_rules(spark):
    docs_df = documents(spark, [(1, "é pin 1234."), (2, "no pin")])
    findings_df = find_secrets(
        docs_df, [SecretRule("pin", r"pin (\d+)", group=1)], build_index(docs_df)
    )
    assert collect_spans(findings_df) == [(1, [("pin", 6, 10)]), (2, [])]


def test_redaction_merges_overlaps_and_preserves_clean_rows(spark):
    secret_rows = [
        (100, f'😀 token = "{HEX}" and {ACCESS}{HEX[10:]}{HEX} é'),
        (101, HEX),
        (102, f"token=x{HEX}x.{HEX}, end"),
    ]
    redacted_rows = [
        (100, '😀 token = "[REDACTED]" and [REDACTED] é'),
        (101, "[REDACTED]"),
        (102, "token=[REDACTED], end"),
    ]
    docs_df = documents(spark, make_edge_case_documents() + secret_rows).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    redacted_df = redact_secrets(docs_df)
    expected = [(*row, -1) for row in make_edge_case_documents()] + [
        (doc_id, text, len(text)) for doc_id, text in redacted_rows
    ]
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == sort_rows(
        expected
    )


def test_secret_findings_matches_reference_scan(spark, corpus_dir):
    base_rules = [
        RULES[0],
        SecretRule("access", "AKIA[A-Z0-9]+", least_length=20),
        SecretRule("hex", "[0-9a-f]+", least_length=24),
    ]

    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(row: dict) -> tuple:
        spans = reference_spans(row["text"], base_rules, whole_matches=True)
        counts = (sum(span[0] == rule.kind for span in spans) for rule in base_rules)
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        return (
            row["doc_id"],
            *counts,
            digest,
            format_spans(reference_spans(row["text"], whole_matches=True)),
        )

    expected = sorted(map(build_expected_row, read_table_rows(corpus_dir, "documents")))
    assert collect_sorted_rows(secret_findings(spark, corpus_dir)) == expected and any(
        row[-1] for row in expected
    )


def test_secret_findings_reports_full_assignment_and_applies_min_length_to_value(
    spark, tmp_path
):
    documents(spark, [(1, f'😀 Token = "{HEX}" secret=short')]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:43,hex:11:43"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert collect_sorted_rows(secret_findings(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, spans)
    ]
