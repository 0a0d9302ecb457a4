"""Test graph-based approximate nearest neighbour search against brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.graph import build_graph, robust_prune
from tillhouse.llm.neighbours import GraphIndex
from tillhouse.sources.frames import create_small_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall_at_k(rows, vectors, k):
    """Return mean recall@k, asserting that every query has k correctly ordered rows with exact scores."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in sorted(vectors)], float)
    rows_by_query = {}
    for row in sorted(rows):
        rows_by_query.setdefault(row.query_id, []).append(row)
    assert sorted(rows_by_query) == [vec_id for vec_id in ids if vec_id % 20 == 0]

    hits = 0
    for query_id, ranked in rows_by_query.items():
        scores = np.cumsum(matrix * np.array(vectors[query_id], float), axis=1)[:, -1]
        ground_truth = [
            vec_id
            for vec_id in ids[np.argsort(-scores, kind="stable")]
            if vec_id != query_id
        ][:k]
        assert [row.rank for row in ranked] == list(range(1, k + 1))
        assert ranked == sorted(ranked, key=lambda row: (-row.score, row.vec_id))
        assert all(
            row.score == scores[ids.searchsorted(row.vec_id)] and row.vec_id != query_id
            for row in ranked
        )
        hits += len({row.vec_id for row in ranked} & set(ground_truth))
    return hits / k / len(rows_by_query)


@pytest.mark.parametrize(
    "kind", ["scattered", "tight clusters", "uneven lengths", "a third equal"]
)
def test_recall_across_multiple_shards(spark, kind):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 48))
    if kind == "tight clusters":
        matrix[:2000] = matrix[rng.integers(2000, 2008, 2000)] + 0.05 * matrix[:2000]
    elif kind == "uneven lengths":
        matrix *= rng.lognormal(sigma=0.8, size=(3000, 1))
    elif kind == "a third equal":
        matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = create_small_dataframe(spark, list(vectors.items()), VECTOR_SCHEMA)

    index = GraphIndex.build(vectors_df, shard_rows=1500)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    recall = recall_at_k(index.search(queries_df, 20).collect(), vectors, 20)
    assert recall >= 0.95 and index.recall(queries_df, 20) == pytest.approx(recall)


def test_pruning_keeps_diverse_edges_and_relaxation_adds_long_edges():
    points = np.array([[0, 0], [1, 0], [1.5, 0], [9, 0], [0, -3]], np.float32)
    node = np.array([0])
    candidates = np.array([[3, 2, 4, 1]])
    assert robust_prune(points, node, candidates, 4, 1.0).tolist() == [[1, 4, -1, -1]]
    assert robust_prune(points, node, candidates, 4, 1.2).tolist() == [[1, 4, 3, -1]]


def test_all_nodes_are_reachable_in_sparse_graph():
    points = np.random.default_rng(2).normal(size=(300, 8)).astype(np.float32)
    graph = build_graph(points, degree=2, width=8, relaxation=1.2)
    assert sorted(graph.search(points[:1], 300)[0][0]) == list(range(300))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (1, [2.0, 0.0]),
        (2, [-(2.0**120), 0.0]),
        (4, [1.0]),
    ]
    vectors = create_small_dataframe(
        spark,
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)],
        VECTOR_SCHEMA,
    )
    vectors = vectors.withColumns(
        {name: F.lit("x") for name in ("score", "shard", "rank", "dimensions")}
    )
    neighbours = sorted(GraphIndex.build(vectors).search(vectors, 20).collect())
    assert neighbours[:3] == [(0, 1, 1, 2.0), (0, 2, 3, 2.0), (0, 3, 2, -(2.0**120))]
    assert [row.query_id for row in neighbours] == sorted([0, 1, 2, 3] * 3)
    assert GraphIndex.build(vectors.limit(0)).search(vectors, 5).count() == 0


def test_query_meets_recall_target_on_sample_data(spark, large_sample_dir):
    vectors = dict(
        read_table(spark, large_sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert (
        recall_at_k(
            queries.nearest_embeddings(spark, large_sample_dir).collect(), vectors, 20
        )
        >= 0.95
    )
