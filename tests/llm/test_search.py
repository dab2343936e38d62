import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from tiffin.llm.ball_tree import NO_SCORE, BallTree, TopKResults
from tiffin.llm.queries import nearest_embeddings
from tiffin.llm.search import quantize, top_inner_products
from tiffin.specs import load_specification

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        candidate_ids = (
            candidate_id for candidate_id in candidates if candidate_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, candidates[candidate_id])), candidate_id)
            for candidate_id in candidate_ids
        )
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(ranked[:k], 1)
        ]
    return results


def search_tree(
    tree: BallTree, queries: np.ndarray, k: int, bar: int = NO_SCORE
) -> set[tuple]:
    top_k = TopKResults(k, np.full(len(queries), bar), np.zeros(len(queries), np.int64))
    tree.search(np.arange(len(queries)), queries, top_k)
    return set(zip(*(column.tolist() for column in top_k.found())))


@pytest.mark.parametrize("scale", [1, 2**18])
def test_ball_tree_is_exact_and_prunes_most_clustered_points(scale):
    rng = np.random.default_rng(1)
    points = np.tile(
        rng.integers(-1000, 1000, (40, 8)), (50, 1)
    ) * scale + rng.integers(-9, 9, (2000, 8))
    tree = BallTree(np.arange(2000), points, leaf_size=16)
    expected = brute_force_top_k(
        dict(enumerate(points[:30].tolist())), dict(enumerate(points.tolist())), 5
    )
    assert search_tree(tree, points[:30], 5) == {
        (query_id, candidate_id, score) for query_id, _, candidate_id, score in expected
    }
    assert tree.scored < 0.35 * 30 * 2000


def test_unreachable_score_threshold_prunes_entire_tree():
    points = np.random.default_rng(2).integers(-5, 5, (500, 4))
    tree = BallTree(np.arange(500), points, leaf_size=16)
    assert search_tree(tree, points[:10], 3, bar=1000) == set() and tree.scored == 0


def test_sharded_search_matches_brute_force_with_ties_and_skew(spark, nothing_is_small):
    rng = np.random.default_rng(3)
    vectors = {
        n - 50: [2, 2, -1] if n % 3 == 0 else rng.integers(-2, 3, 3).tolist()
        for n in range(400)
    }
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 6, shard_components=100
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        {n: vectors[n] for n in vectors if n % 7 == 0}, vectors, 6
    )


def test_handles_nulls_duplicate_ids_and_mismatched_dimensions(spark):
    valid_vectors = {1: [1, 2], 2: [0, 0], 3: [], 4: [-1, 5, 7], 5: [-3]}
    edge_case_rows = [
        (1, [1, 2]),
        (1, [9, 9]),
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *edge_case_rows])
    )
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 20, shard_components=3)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 20)


def test_quantize_floors_values_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [float("nan")],
        [1.0, float("-inf")],
        [None, 1.0],
        None,
        [1e30],
        [],
    ]
    embeddings_df = make_df(
        spark, "n int, embedding array<float>", enumerate(embeddings)
    )
    actual = (
        embeddings_df.orderBy("n").select(quantize(F.col("embedding"), 64)).collect()
    )
    assert [vector for (vector,) in actual] == [
        [32, -1, 63],
        None,
        None,
        None,
        None,
        None,
        [],
    ]


def test_nearest_embeddings_matches_sql_specification(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'"
        )
        expected = sorted(
            connection.sql(load_specification("nearest_embeddings")).fetchall()
        )
    assert (
        expected
        and collect_sorted_rows(nearest_embeddings(spark, corpus_dir)) == expected
    )
