from statistics import fmean

import pytest

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_rows
from tiffin.llm.quality import fit_quality_model
from tiffin.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed: int, num_words: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, num_words).upper().replace(" ", "!!! $$ ")


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n, 200) if n % 2 else generate_corrupted_text(n, 200))
            for n in range(100, 220)
        ]
        + make_edge_case_documents(),
    )
    edge_case_labels = [
        (1, 0),
        (2, None),
        (4, 7),
        (6, 1),
        (6, 1),
        (7, 1),
        (7, 0),
        (None, 1),
        (999, 0),
    ]
    return docs, make_df(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100, 220)] + edge_case_labels
    )


def test_classifies_unseen_documents_using_full_text(spark, training):
    texts = [
        generate_text(1, 300),
        generate_corrupted_text(2, 300),
        f"{generate_text(3, 500)} {generate_corrupted_text(4, 20_000)}",
        f"{generate_corrupted_text(5, 500)} {generate_text(6, 20_000)}",
    ]
    predictions_df = fit_quality_model(*training).classify(
        documents(spark, enumerate(texts))
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_training_sample_is_independent_of_partitioning(training):
    docs, labels = training
    model = fit_quality_model(docs, labels, sample_docs=50)
    assert model == fit_quality_model(
        docs.coalesce(1), labels.repartition(5), sample_docs=50
    )
    assert model != fit_quality_model(docs, labels)


@pytest.mark.parametrize("labels", [[], [(6, 1)], [(1, 0), (4, 1), (5, 0), (6, 1)]])
def test_scores_edge_case_documents_with_few_or_no_labels(spark, labels):
    docs = documents(spark, make_edge_case_documents())
    scores = collect_sorted_rows(
        fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels)).classify(docs),
        "text",
        "score",
    )
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for text, score in scores if not text}) == 1
    assert labels or {score for _, score in scores} == {0.5}


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    predictions = [
        row
        for row in quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        fmean(row.predicted == true_labels[row.doc_id] for row in predictions) >= 0.97
    )
    assert fmean(row.score for row in predictions) == pytest.approx(
        fmean(true_labels[row.doc_id] for row in predictions), abs=0.02
    )
