import numpy as np
import pytest

from reelmart.llm.graph_search import find_nearest_neighbours
from reelmart.llm.neighbour_graph import build_graph
from tests.support import make_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.fixture(scope="module")
def points():
    """Random vectors, a tight cluster far from the origin, and duplicates of one vector (a third of all rows)."""
    rng = np.random.default_rng(1)
    parts = [
        rng.normal(size=(1_800, 16)),
        rng.normal(1_000, 0.01, (200, 16)),
        np.full((1_000, 16), 0.1),
    ]
    return rng.permutation(np.concatenate(parts)).astype(np.float32).astype(np.float64)


@pytest.fixture(scope="module")
def embeddings(cluster_like, points):
    return make_df(cluster_like, EMBEDDINGS_SCHEMA, enumerate(points.tolist()))


@pytest.fixture(scope="module")
def graph(embeddings):
    return build_graph(embeddings, degree=16)


def nearest(points, query_id, candidate_ids):
    distances = np.linalg.norm(points - points[query_id], axis=1)
    return sorted(
        (distances[vec_id], vec_id) for vec_id in candidate_ids if vec_id != query_id
    )[:10]


def test_nn_descent_has_high_recall_and_deduplicates_vectors(points, graph):
    links = dict(collect_sorted_rows(graph.nodes, "node", "links"))
    assert (len(links), graph.copies.count()) == (2_001, 3_000) and max(
        map(len, links.values())
    ) <= 32
    hits = [
        neighbour in links[node]
        for node in list(links)[::20]
        for _, neighbour in nearest(points, node, links)
    ]
    assert np.mean(hits) >= 0.9


def test_search_widens_beam_until_min_recall_is_met(points, embeddings, graph):
    rows = find_nearest_neighbours(
        graph, embeddings.where("vec_id % 20 = 0"), beam=1, min_recall=0.999
    ).collect()
    expected = {
        query_id: nearest(points, query_id, range(len(points)))
        for query_id in range(0, len(points), 20)
    }
    assert len(rows) == 10 * len(expected) and rows[0].sample_recall >= 0.999
    assert (
        np.mean([row.vec_id == expected[row.query_id][row.rank - 1][1] for row in rows])
        >= 0.99
    )
    for row in rows:
        assert row.score == pytest.approx(
            np.linalg.norm(points[row.vec_id] - points[row.query_id]), rel=1e-12
        )


def test_search_supports_queries_outside_graph(cluster_like, points, graph):
    query_vectors = np.random.default_rng(2).normal(size=(20, 16)).astype(np.float32)
    queries_df = make_df(
        cluster_like, EMBEDDINGS_SCHEMA, enumerate(query_vectors.tolist(), len(points))
    )
    actual = set(
        collect_sorted_rows(
            find_nearest_neighbours(graph, queries_df, beam=64), "query_id", "vec_id"
        )
    )
    all_points = np.concatenate([points, query_vectors])
    expected = {
        (query_id, vec_id)
        for query_id in range(3_000, 3_020)
        for _, vec_id in nearest(all_points, query_id, range(3_000))
    }
    assert len(actual & expected) >= 0.9 * len(expected)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 1]),
        (3, [1, 2]),
        (1, [2, 1]),
        (2, [1, 2]),
        (2, [1, 2]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS node", "'x' AS vector", "2 AS score"
    )
    neighbours_df = find_nearest_neighbours(
        build_graph(embeddings), embeddings.where("vec_id NOT IN (1, 2)")
    )
    assert collect_sorted_rows(
        neighbours_df, "query_id", "rank", "vec_id", "score"
    ) == [
        *[(0, rank, rank, 1.0) for rank in (1, 2, 3)],
        (3, 1, 2, 0.0),
        (3, 2, 0, 1.0),
        (3, 3, 1, 2**0.5),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert find_nearest_neighbours(build_graph(embeddings), embeddings).collect() == []
