"""Connected components in a number of passes logarithmic in the graph size, regardless of its diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its first
neighbour in a random ordering, and the process repeats on the contracted graph. To reduce the number
of passes, each task also collapses any longer paths among its local edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.runtime import materialize

# Maximum number of Arrow batches a task buffers in memory; each holds 10,000 edges by default.
MAX_BUFFERED_BATCHES = 200


def cluster_by_shared_groups(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Cluster the distinct ``nodes`` that are transitively connected through shared groups.

    ``memberships`` has columns ``node`` and ``group``. Each member is linked only to its group's minimum
    node, so the edge count is linear in the group size. Returns ``node``, ``cluster_id`` (the cluster's
    minimum node) and ``cluster_size``.
    """
    min_nodes = materialize_for_size_estimate(
        memberships.groupBy("group").agg(F.expr("min(node) AS other"))
    )
    edges = (
        lookup_join(memberships, min_nodes, "group")
        .where("node != other")
        .select("node", "other")
    )
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.expr("min(node) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return nodes.join(
        lookup_join(components, materialize_for_size_estimate(clusters), "component"),
        "node",
        "left",
    ).selectExpr(
        "node",
        "coalesce(cluster_id, node) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of ``edges`` (``node``, ``other``) with the ID of its connected ``component``."""
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_contract(edges, seed=len(mappings)))
        mappings.append(mapping)
        relabelled = lookup_join(edges, mapping, "node")
        relabelled = lookup_join(
            relabelled,
            mapping.toDF("other", "other_component"),
            "other",
            keys_from=edges,
        )
        edges = materialize(
            relabelled.where("component != other_component")
            .selectExpr(
                "least(component, other_component) AS node",
                "greatest(component, other_component) AS other",
            )
            .distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        components = materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    # Rebalancing co-locates each node's edges, but splits high-degree nodes across several tasks.
    neighbourhoods = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
        "node"
    )
    hashed_edges = neighbourhoods.selectExpr(
        "*", f"xxhash64(node, {seed}) AS lot", f"xxhash64(other, {seed}) AS other_lot"
    )
    candidates = hashed_edges.mapInArrow(
        partial(_find_local_components, MAX_BUFFERED_BATCHES),
        "node bigint, component bigint, lot bigint",
    )
    return candidates.groupBy("node").agg(F.expr("min_by(component, lot) AS component"))


def _find_local_components(
    batches_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest hash (``lot``) reachable through the buffered edges."""
    while buffered := list(islice(batches, batches_at_once)):
        edges = pa.Table.from_batches(buffered)
        endpoints = np.concatenate([edges["node"], edges["other"]])
        nodes, first_indices, endpoints = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hashes = np.concatenate([edges["lot"], edges["other_lot"]])[first_indices]
        hash_order = np.argsort(hashes)
        nodes = nodes[hash_order]
        hashes = hashes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints]
        roots = _find_component_roots(len(nodes), *np.split(endpoints, 2))
        yield pa.record_batch(
            {"node": nodes, "component": nodes[roots], "lot": hashes[roots]}
        )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
