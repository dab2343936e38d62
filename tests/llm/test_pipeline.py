import inspect
import subprocess
import sys
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    deserialize_token_ids,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import inject_task_failure, make_df, collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.corpus import read_table
from tiffin.llm.packing import pack_documents
from tiffin.llm.token_store import TokenStore
from tiffin.sources.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    func
    for _, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__
]

STANDALONE_LOAD_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
sys.modules["tiffin"], broadcast._from_id = None, int
while sys.stdin.buffer.peek():
    pickle.load(sys.stdin.buffer)
"""


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, corpus_dir):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [
        (n, generate_text(n, 60), "en", f"src{n % 3}", None) for n in range(100, 160)
    ]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in make_edge_case_documents()
    ]
    # The password is a dummy test value.
    rows += [
        (200, generate_text(100, 60).upper(), "en", "src0", 0),
        (201, f"{generate_text(1, 50)} password=madeup1", "en", "src4", 0),
    ]
    invalid_utf8_text = F.expr("IF(doc_id = 101, text || string(X'FF'), text)")
    stage_dfs = [
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows).withColumn("text", invalid_utf8_text)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    raw, recognised, deduplicated, redacted, mixed = (
        Counter(map(tuple, df.select("doc_id", F.make_valid_utf8("text")).collect()))
        for df in stage_dfs[:-1]
    )

    assert (
        {1, 2, 3, 11}
        <= {doc_id for doc_id, _ in raw - recognised}
        <= {None, -3, 1, 2, 3, 4, 5, 11}
    )
    assert {doc_id for doc_id, _ in recognised - deduplicated} == {6, 200}
    assert redacted - deduplicated == {
        (201, f"{generate_text(1, 50)} password=[REDACTED]"): 1
    }
    assert (
        redacted.total() == deduplicated.total()
        and mixed.keys() <= redacted.keys()
        and max(mixed.values()) == 2
    )
    packed_token_counts = Counter(
        token
        for chunk in stage_dfs[-1].collect()
        for token in deserialize_token_ids(chunk.token_ids)
    )
    assert packed_token_counts == Counter(
        token for _, text in mixed.elements() for token in reference_token_ids(text)
    )


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, *QUERIES], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows_and_tasks_unpickle_without_tiffin(
    spark, empty_dir, monkeypatch, query
):
    pickled_tasks = []
    original_dumps = cloudpickle.dumps
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda *args: pickled_tasks.append(original_dumps(*args)) or pickled_tasks[-1],
    )
    assert query(spark, empty_dir).collect() == []
    assert bool(pickled_tasks) != (query is queries.secret_findings)
    subprocess.run(
        [sys.executable, "-c", STANDALONE_LOAD_SCRIPT],
        input=b"".join(pickled_tasks),
        check=True,
    )


def test_task_retries_do_not_change_results(spark, vocabulary, data_root, tmp_path):
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    assert collect_sorted_rows(
        pack_documents(inject_task_failure(docs), vocabulary)
    ) == collect_sorted_rows(pack_documents(docs, vocabulary))
    store = TokenStore(spark, str(tmp_path)).write(
        inject_task_failure(docs), vocabulary
    )
    stored_token_ids = {
        row.doc_id: deserialize_token_ids(row.token_ids)
        for row in inject_task_failure(store.look_up(store.keys())).collect()
    }
    assert stored_token_ids == {
        row.doc_id: reference_token_ids(row.text) for row in docs.collect()
    }
