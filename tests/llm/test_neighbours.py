from __future__ import annotations

import math

import numpy as np
import pytest

from tallylake.llm import queries
from tallylake.llm.neighbours import GraphIndex
from tallylake.llm.pruned_graph import NO_NODE, PrunedGraph
from tests.llm.corpus import read_supplied_rows, with_conflicting_columns
from tests.support import create_df, supplied, to_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    points: np.ndarray, query_id: int, k: int = 10
) -> list[tuple[float, int]]:
    distances = np.linalg.norm(points.astype(np.float64) - points[query_id], axis=1)
    return sorted((d, n) for n, d in enumerate(distances.tolist()) if n != query_id)[:k]


def recall(results: list[tuple], points: np.ndarray, query_ids: range) -> float:
    expected = {
        (query_id, n): d
        for query_id in query_ids
        for d, n in brute_force_neighbours(points, query_id)
    }
    hits = [(score, expected[q, n]) for q, _, n, score in results if (q, n) in expected]
    assert len(results) == len(expected) and all(
        math.isclose(*hit, rel_tol=1e-12) for hit in hits
    )
    return len(hits) / len(expected)


def test_graph_is_sparse_and_all_nodes_are_reachable():
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(6, 1, 16)) + rng.normal(0, 0.01, (6, 100, 16))).reshape(
        -1, 16
    )
    graph = PrunedGraph.build(points.astype(np.float32), degree=6, beam=16, alpha=1.2)
    for node, edges in enumerate(graph.edges):
        edges = edges[edges != NO_NODE].tolist()
        assert 0 < len(edges) == len(set(edges) - {node}) <= 9
    assert sorted(graph.search(graph.points[:1], beam=600)[0]) == list(range(600))


def test_recall_across_shards_and_blocks_with_clustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3_000, 32)).astype(np.float32)
    points[1::3] = points[1]
    points[2::9] = points[2] + rng.normal(0, 0.01, points[2::9].shape)
    vectors = create_df(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    index = GraphIndex.build(vectors, shard_components=1_500 * 32)
    results = to_tuples(
        index.search(vectors.filter("vec_id % 50 = 0"), block_size=40).toArrow()
    )
    assert index.nodes.selectExpr("explode(vec_ids)").distinct().count() == len(points)
    assert recall(results, points, range(0, 3_000, 50)) >= 0.98


def test_search_handles_invalid_vectors_duplicate_ids_and_ties(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 3.0]),
        (4, [1.0, -3.0]),
        (4, [1.0, -3.0]),
        (4, [9.0, 9.0]),
    ]
    rows += [
        (6, [1.0, 0.0]),
        (7, [3e38, 0.0]),
        (8, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.5]),
    ]
    vectors = create_df(
        spark, VECTORS_SCHEMA, rows + list(enumerate(invalid_embeddings, 10))
    )
    vectors = with_conflicting_columns(vectors, "shard", "score", "query_id")
    result_df = GraphIndex.build(vectors).search(
        vectors.filter("vec_id = 0 OR vec_id >= 8")
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    expected = [
        (0, 1, 6, 0.0),
        (0, 2, 4, 3.0),
        (0, 3, 5, 3.0),
        (0, 4, 7, pytest.approx(3e38)),
    ]
    assert sorted(to_tuples(result_df.toArrow())) == expected


def test_empty_index_returns_no_results(spark):
    index = GraphIndex.build(create_df(spark, VECTORS_SCHEMA, []))
    assert index.search(create_df(spark, VECTORS_SCHEMA, [(0, [1.0])])).count() == 0


@pytest.mark.parametrize(
    ("element", "dtype"), [("float", "f4"), ("double", "f8"), ("byte", "i1")]
)
def test_saved_index_preserves_element_type_and_scores_in_double_precision(
    spark, tmp_path, element, dtype
):
    points = np.random.default_rng(2).uniform(-120, 120, (200, 8)).astype(dtype)
    rows = list(enumerate(points.tolist()))
    vectors = create_df(spark, f"vec_id long, embedding array<{element}>", rows)
    GraphIndex.build(vectors, shard_components=100 * 8).save(str(tmp_path / "index"))
    index = GraphIndex.load(spark, str(tmp_path / "index"))
    assert (index.shards, index.shard_size) == (2, 100)
    assert dict(index.nodes.dtypes)["embedding"] == dict(vectors.dtypes)["embedding"]
    results = to_tuples(index.search(vectors.filter("vec_id % 20 = 0")).toArrow())
    assert recall(results, points, range(0, 200, 20)) == 1


def test_recall_on_supplied_embeddings(spark):
    points = np.array(
        [row["embedding"] for row in read_supplied_rows("embeddings", "sf0.1")]
    )
    results = to_tuples(queries.nearest_neighbours(spark, supplied("sf0.1")).toArrow())
    assert recall(results, points, range(0, len(points), 100)) >= 0.95
