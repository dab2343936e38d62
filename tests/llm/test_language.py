import zlib
from base64 import b64encode
from collections import Counter
from random import Random
from statistics import fmean

import pytest
import regex

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tiffin.llm import language
from tiffin.llm.corpus import read_table
from tiffin.llm.language import count_ngrams, fit_language_profiles
from tiffin.llm.queries import document_languages

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
NORTHERN = "sch ung ei ß ü keit"
SOUTHERN = "ción ñ ado os í ll"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, generate_text(1, 900, NORTHERN), "north"),
        (2, generate_text(2, 900, SOUTHERN), "south"),
    ]
    return fit_language_profiles(
        make_df(
            spark,
            LABELLED_DOCS_SCHEMA,
            [*rows, (3, None, "north"), (4, "qqq", None), (5, "123", "digits")],
        )
    )


def test_ngram_counts_match_reference_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(language, "_CODE_POINTS_AT_ONCE", 37)
    text = f"A, b2C --Été ½ 漢字 {generate_text(1, 100)}"
    words = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
    expected = Counter(
        word[i : i + n]
        for word in words
        for n in range(1, 6)
        for i in range(len(word) - n + 1)
    )
    del expected[" "]
    assert sorted(count_ngrams(text)[1]) == sorted(expected.values())


def test_score_uses_out_of_place_rank_distance(spark):
    profiles = fit_language_profiles(
        make_df(spark, LABELLED_DOCS_SCHEMA, [(1, "a a b", "x"), (2, "a a b", "y")]),
        size=10,
    )
    # The four n-grams of "a" have ranks 0 to 3 and those of "b" 4 to 7. Both languages tie.
    assert [profiles.nearest(text) for text in ("a", "b", "c")] == [
        ("x", 1.0),
        ("x", 0.6),
        ("x", 0.0),
    ]


def test_every_edge_case_document_gets_a_prediction(spark, profiles):
    rows = [
        *make_edge_case_documents(),
        (20, "12 ½ + ²!"),
        (21, f"{generate_text(3, 100, NORTHERN)} {generate_text(4, 5000, SOUTHERN)}"),
    ]
    predictions = profiles.identify(documents(spark, rows)).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        None,
        1,
        2,
        3,
        20,
    }
    assert [row.lang_pred for row in predictions if row.doc_id == 21] == ["south"]


def test_drops_unrecognised_documents_and_corrects_labels(spark, profiles):
    rows = [
        (1, generate_text(5, 9, SOUTHERN), "north"),
        (2, "Schung.", None),
        (3, "другое", "north"),
        (4, None, "south"),
    ]
    docs = with_conflicting_columns(make_df(spark, LABELLED_DOCS_SCHEMA, rows))
    recognised_df = profiles.keep_recognised(docs)
    assert recognised_df.columns == docs.columns and collect_sorted_rows(
        recognised_df, "doc_id", "lang"
    ) == [(1, "south"), (2, "north")]


def test_rejects_unknown_languages_with_the_same_alphabet(spark, corpus_dir):
    corpus_df = read_table(spark, corpus_dir, "documents")
    corpus_profiles = fit_language_profiles(corpus_df)
    # Finnish text and a base64 attachment, both synthetic.
    finnish_text = (
        "Kesällä aurinko paistaa pitkään ja järvien rannoilla vietetään juhannusta. Talvella lunta sataa runsaasti ja "
        "lapset hiihtävät kouluun metsän läpi. Kahvia juodaan enemmän kuin missään muualla maailmassa, ja saunassa "
        "käydään joka viikko."
    )
    unknown_df = documents(
        spark, enumerate([finnish_text, b64encode(Random(1).randbytes(3000)).decode()])
    )
    assert all(
        row.score > language.MIN_SCORE
        for row in corpus_profiles.identify(unknown_df).collect()
    )
    assert corpus_profiles.keep_recognised(unknown_df).count() == 0
    assert corpus_profiles.keep_recognised(corpus_df).count() == corpus_df.count()


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_df(spark, LABELLED_DOCS_SCHEMA, [(1, "some text", None)])
    assert collect_sorted_rows(
        fit_language_profiles(docs).identify(docs), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_held_out_accuracy(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus_dir, "documents")
    }
    predictions = document_languages(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        fmean(
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        )
        >= 0.98
    )
    assert min(row.score for row in predictions) >= language.MIN_SCORE
