"""Compare the graph operators with pure Python reference implementations that materialize every edge."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from reelmart.operators import components, distances, networks
from tests.support import assert_same_rows, make_df, collect_sorted_rows, work_of

NODES = range(-3, 90)


@pytest.fixture(scope="module")
def memberships():
    """Build a graph with a hub, three large overlapping groups, many small ones, and disconnected parts and nodes."""
    rng = random.Random(5)
    groups = [range(20), range(8, 26), range(5, 22), [80, 81], [81, 82], [85]]
    groups += [[-3, rng.randrange(70)] for _ in range(12)]
    groups += [rng.sample(range(75), rng.randrange(1, 4)) for _ in range(45)]
    return sorted(
        {(node, group) for group, nodes in enumerate(groups) for node in nodes}
    )


@pytest.fixture(scope="module")
def links(memberships):
    nodes_by_group = defaultdict(list)
    edge_weights = {node: Counter() for node in NODES}
    for node, group in memberships:
        nodes_by_group[group].append(node)
    for nodes in nodes_by_group.values():
        for node, neighbour in permutations(nodes, 2):
            edge_weights[node][neighbour] += 1
    return edge_weights


def make_nodes_df(spark, nodes):
    return make_df(spark, "node bigint", [(node,) for node in nodes])


def make_memberships_df(spark, rows):
    return make_df(spark, "node bigint, group bigint", rows)


def breadth_first_search(adjacency, source) -> list[tuple]:
    visited, frontier = {source: (0, None)}, {source}
    while frontier:
        next_frontier = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - visited.keys()
        visited |= {
            node: (
                visited[min(frontier)][0] + 1,
                min(adjacency[node].keys() & frontier),
            )
            for node in next_frontier
        }
        frontier = next_frontier
    return [
        (node, *hops_and_predecessor) for node, hops_and_predecessor in visited.items()
    ]


def test_clusters_match_bfs_components(cluster_like, memberships, links):
    reachable = {
        node: [other for other, *_ in breadth_first_search(links, node)]
        for node in NODES
    }
    clusters_df = components.cluster_by_shared_groups(
        make_nodes_df(cluster_like, NODES),
        make_memberships_df(cluster_like, memberships),
    )
    assert collect_sorted_rows(clusters_df) == [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]


def test_long_chain_is_one_component(cluster_like):
    edges_df = cluster_like.range(5_000).selectExpr("id AS node", "id + 1 AS other")
    assert collect_sorted_rows(
        components.connected_components(edges_df).groupBy("component").count(), "count"
    ) == [(5_001,)]


@pytest.mark.parametrize("block_vertices", [4, 10_000])
def test_shortest_paths_match_bfs(spark, memberships, links, block_vertices):
    paths_df = distances.compute_shortest_paths(
        make_nodes_df(spark, [0]),
        make_memberships_df(spark, memberships),
        block_vertices,
    )
    assert_same_rows(paths_df.collect(), breadth_first_search(links, 0))


@pytest.mark.parametrize(("groups", "cast"), [(105_000, 2), (3_000, 3)])
def test_shortest_paths_cover_high_diameter_graph_in_few_passes(
    spark, groups, cast, monkeypatch
):
    original_contract = distances._contract
    passes = []
    monkeypatch.setattr(
        distances,
        "_contract",
        lambda *args, seed: passes.append(seed) or original_contract(*args, seed),
    )
    chain_df = spark.range(groups).selectExpr(
        f"explode(sequence(id, id + {cast - 1})) AS node", "id AS group"
    )
    with work_of(spark) as metrics:
        paths = (
            distances.compute_shortest_paths(make_nodes_df(spark, [0]), chain_df)
            .toArrow()
            .sort_by("node")
        )
    nodes = range(groups + cast - 1)
    assert paths["hops"].to_pylist() == [-(-node // (cast - 1)) for node in nodes]
    assert paths["via"].to_pylist() == [
        max(node - cast + 1, 0) if node else None for node in nodes
    ]
    assert len(passes) < 10 and metrics["stages"] < 600


def test_count_neighbours_deduplicates_across_shared_groups(
    cluster_like, memberships, links
):
    memberships_df = networks.with_group_sizes(
        make_memberships_df(cluster_like, memberships)
    )
    counts_df = networks.count_neighbours(memberships_df, large_group=10)
    assert collect_sorted_rows(counts_df) == [
        (node, len(neighbours)) for node, neighbours in links.items() if neighbours
    ]


def test_pagerank(spark, memberships, links):
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(3):
        dangling_mass = sum(score for node, score in scores.items() if not links[node])
        contribs = {
            node: score / links[node].total()
            for node, score in scores.items()
            if links[node]
        }
        incoming = {
            node: sum(
                contribs[neighbour] * weight
                for neighbour, weight in links[node].items()
            )
            for node in NODES
        }
        scores = {
            node: 0.15 / len(NODES)
            + 0.85 * (incoming[node] + dangling_mass / len(NODES))
            for node in NODES
        }
    memberships_df = networks.with_group_sizes(make_memberships_df(spark, memberships))
    assert_same_rows(
        networks.pagerank(
            make_nodes_df(spark, NODES), memberships_df, iterations=3
        ).collect(),
        scores.items(),
    )
