"""Shortest paths in a graph whose nodes are connected by shared group membership.

Breadth-first search would need one pass per edge of a long path, so the bipartite node-group graph is
contracted first: low-degree vertices are replaced by weighted shortcuts between their neighbours. Each
pass removes a constant fraction of these vertices, eliminating chains, trees and strips in a logarithmic
number of passes. The search runs on the remaining dense core, then removed vertices are restored in reverse order.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from math import ceil, inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    anti_join_aggregated,
)
from reelmart.runtime import iterate, materialize

# Vertices above this degree are not contracted, since their shortcuts would far outnumber the edges removed.
SPARSE_DEGREE = 8
# Target number of vertices per block. Each block is contracted by a single task.
BLOCK_VERTICES = 50_000
# Contraction stops when a pass removes fewer vertices than this.
MIN_GAIN = 32

_EDGE = dict(vertex=pa.string(), other=pa.string(), length=pa.int64())
_CONTRACTED = pa.schema(dict(**_EDGE, block=pa.int64(), turn=pa.int64()))
_REACHED = pa.schema(dict(vertex=pa.string(), distance=pa.int64()))


def compute_shortest_paths(
    start: DataFrame, memberships: DataFrame, block_vertices: int = BLOCK_VERTICES
) -> DataFrame:
    """Return the minimum ``hops`` from any ``start`` node to each node reachable through ``memberships``.

    ``memberships`` must be distinct. ``via`` is the predecessor: the lowest-ID neighbour one hop closer.
    """
    sources = materialize(
        start.selectExpr("concat('n', node) AS vertex", "0L AS distance")
    )
    endpoints = memberships.selectExpr(
        "concat('n', node) AS node", "concat('g', group) AS group"
    )
    edges = materialize(
        endpoints.selectExpr(
            "stack(2, node, group, group, node) AS (vertex, other)", "1L AS length"
        )
    )
    removals = []
    while not removals or removals[-1].select("vertex").distinct().count() >= MIN_GAIN:
        edges, removed = _contract(edges, sources, block_vertices, seed=len(removals))
        removals.append(removed)

    distances = _search(sources, edges)
    for removed in reversed(removals):
        with_distances = lookup_join(
            removed, distances.toDF("other", "distance"), "other", "left"
        )
        distances = materialize(
            distances.union(
                with_distances.groupBy("block").applyInArrow(
                    _restore_vertices, from_arrow_schema(_REACHED)
                )
            )
        )

    nodes = distances.where("vertex LIKE 'n%'")
    nodes = nodes.selectExpr(
        "bigint(substr(vertex, 2)) AS node", "int(distance / 2) AS hops"
    )
    members = lookup_join(memberships, nodes, "node")
    nearest_members = materialize_for_size_estimate(
        members.groupBy("group").agg(F.expr("min(struct(hops, node)) AS entry"))
    )
    predecessors = (
        lookup_join(memberships, nearest_members, "group")
        .groupBy("node")
        .agg(F.expr("min(entry).node AS via"))
    )
    return nodes.join(predecessors, "node", "left").selectExpr(
        "node", "hops", "IF(hops > 0, via, NULL) AS via"
    )


def _contract(
    edges: DataFrame, sources: DataFrame, block_vertices: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass.

    Returns the remaining edges, and the edges each removed vertex had at its removal step (``turn``).
    """
    degrees = edges.groupBy("vertex").count()
    low_degree = materialize(
        anti_join_aggregated(degrees, sources, "vertex")
        .where(f"count <= {SPARSE_DEGREE}")
        .select("vertex")
    )
    num_blocks = max(ceil(low_degree.count() / block_vertices), 1)
    blocks = low_degree.selectExpr(
        "vertex", f"pmod(xxhash64(vertex, {seed}), {num_blocks}) AS block"
    )
    block_edges = lookup_join(edges, blocks, "vertex")
    block_edges = lookup_join(
        block_edges,
        blocks.toDF("other", "other_block"),
        "other",
        "left",
        keys_from=edges,
    )
    changes = materialize(
        block_edges.groupBy("block").applyInArrow(
            _contract_vertices, from_arrow_schema(_CONTRACTED)
        )
    )

    removed = changes.where("turn IS NOT NULL")
    shortcuts = changes.where("turn IS NULL").select(*_EDGE)
    removed_vertices = materialize_for_size_estimate(
        removed.select("vertex").distinct()
    )
    remaining = lookup_join(
        edges.unionByName(shortcuts),
        removed_vertices,
        "vertex",
        "left_anti",
        keys_from=edges,
    )
    remaining = lookup_join(
        remaining, removed_vertices.toDF("other"), "other", "left_anti", keys_from=edges
    )
    shortest = remaining.groupBy("vertex", "other").agg(F.min("length").alias("length"))
    return materialize(shortest), removed


def _contract_vertices(edges: pa.Table) -> pa.Table:
    """Contract one block. Vertices with a neighbour in a lower block are skipped, so blocks never conflict."""
    block = edges["block"][0].as_py()
    adjacency = defaultdict(dict)
    deferred = set()
    for vertex, other, length, other_block in zip(
        *edges.select([*_EDGE, "other_block"]).to_pydict().values()
    ):
        adjacency[vertex][other] = length
        if other_block is not None and other_block < block:
            deferred.add(vertex)

    rows, shortcuts = [], defaultdict(dict)
    for step, vertex in enumerate(
        sorted(
            adjacency.keys() - deferred,
            key=lambda vertex: (len(adjacency[vertex]), vertex),
        )
    ):
        if len(adjacency[vertex]) > SPARSE_DEGREE:
            continue
        neighbours = adjacency.pop(vertex)
        rows.extend(
            (vertex, other, length, block, step) for other, length in neighbours.items()
        )
        neighbour_edges = {
            other: adjacency[other] if other in adjacency else shortcuts[other]
            for other in neighbours
        }
        for neighbour, other in combinations(neighbours, 2):
            length = neighbours[neighbour] + neighbours[other]
            neighbour_edges[neighbour][other] = min(
                length, neighbour_edges[neighbour].get(other, inf)
            )
            neighbour_edges[other][neighbour] = min(
                length, neighbour_edges[other].get(neighbour, inf)
            )
        for out_edges in neighbour_edges.values():
            out_edges.pop(vertex, None)
    for vertex, neighbours in (adjacency | shortcuts).items():
        rows.extend(
            (vertex, other, length, block, None) for other, length in neighbours.items()
        )
    return pa.Table.from_pylist(
        [dict(zip(_CONTRACTED.names, row)) for row in rows], _CONTRACTED
    )


def _search(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute distances in the core graph by relaxing the edges of newly improved vertices until convergence."""

    def relax(distances: DataFrame, _: int) -> DataFrame:
        candidates = lookup_join(
            edges, distances.where("NOT old"), "vertex"
        ).selectExpr("other", "distance + length", "false")
        combined = distances.withColumn("old", F.lit(True)).union(candidates)
        unchanged = "min(distance) <=> min(IF(old, distance, NULL))"
        return combined.groupBy("vertex").agg(
            F.expr("min(distance) AS distance"), F.expr(f"{unchanged} AS old")
        )

    initial = sources.withColumn("old", F.lit(False))
    return iterate(
        initial, relax, lambda distances, _: distances.where("NOT old").isEmpty()
    ).drop("old")


def _restore_vertices(edges: pa.Table) -> pa.Table:
    """Compute each removed vertex's distance as the shortest path through one of its former neighbours.

    Those neighbours were either retained or removed later, so vertices are processed in reverse removal order.
    """
    distances = {}
    latest_first = edges.sort_by([("turn", "descending")]).select([*_EDGE, "distance"])
    for vertex, other, length, other_distance in zip(
        *latest_first.to_pydict().values()
    ):
        candidate = length + (
            distances.get(other, inf) if other_distance is None else other_distance
        )
        if candidate < distances.get(vertex, inf):
            distances[vertex] = candidate
    return pa.table([list(distances), list(distances.values())], schema=_REACHED)
