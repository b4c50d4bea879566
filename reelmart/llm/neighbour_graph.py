"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each iteration joins every node's forward and reverse
neighbours to their vectors and compares them pairwise. Any that are closer to a node than its current farthest
neighbour become its candidates. Nodes are hash-partitioned into blocks of bounded size, and each vector is
shuffled once to every block that needs it.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    find_equal_runs,
    flatten_list_array,
    lengths_to_group_ids,
    lengths_to_positions,
    to_list_array,
)
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import top_n
from reelmart.runtime import iterate, materialize_and_clean_up

# Maximum number of vector components across the neighbourhoods of one block.
BLOCK_COMPONENTS = 1 << 24
BLOCKS_PER_CORE = 2
# Number of distances a task computes per batch, and of candidates it buffers before pruning to the nearest.
DISTANCES_PER_BATCH = 1 << 19
CANDIDATES_PER_BATCH = 1 << 20
# Number of random groups used to initialise each node's neighbours.
RANDOM_GROUPS = 4


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph over deduplicated vectors.

    ``nodes`` has one row per distinct ``vector`` with its ``links``; ``node`` is the smallest id with that vector.
    ``copies`` maps every ``vec_id`` to its ``node``.
    """

    nodes: DataFrame
    copies: DataFrame
    n_nodes: int
    dimension: int
    n_blocks: int


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.1,
    max_iterations: int = 20,
) -> NeighbourGraph:
    """Link each ``embedding`` to its ``degree`` nearest neighbours and up to ``degree`` reverse neighbours.

    Uses Euclidean distance. Stops once the fraction of neighbours updated in an iteration is at most
    ``convergence_threshold``. Vectors rejected by ``get_valid_vectors`` are excluded, as are those whose dimension
    is not the most common one. Duplicate vectors share one node, so they cannot displace other neighbours.
    Other columns are ignored.
    """
    spark = embeddings.sparkSession
    valid_vectors = materialize_and_clean_up(
        spark, lambda: get_valid_vectors(embeddings)
    )
    most_common = (
        valid_vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimension = most_common.length if most_common else 1
    valid_vectors = valid_vectors.where(F.size("vector") == dimension)
    distinct_vectors = materialize_and_clean_up(
        spark,
        lambda: valid_vectors.groupBy("vector").agg(F.min("vec_id").alias("node")),
    )
    node_mapping = materialize_and_clean_up(
        spark,
        lambda: lookup_join(valid_vectors, distinct_vectors, "vector").select(
            "node", "vec_id"
        ),
    )
    n_nodes = distinct_vectors.count()
    min_blocks = BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    n_blocks = max(
        ceil(n_nodes * 2 * degree * dimension / BLOCK_COMPONENTS), min_blocks
    )

    def run_iteration(graph: DataFrame, iteration: int) -> DataFrame:
        members = (
            _sample_neighbourhoods(graph, degree, iteration)
            if iteration
            else _assign_random_groups(graph, n_nodes, 2 * degree)
        )
        return _refine_graph(graph, members, degree, n_blocks)

    def has_converged(graph: DataFrame, iteration: int) -> bool:
        n_updates = (
            graph.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0] or 0
        )
        return (
            not n_updates
            or iteration >= max_iterations
            or iteration > 1
            and n_updates <= convergence_threshold * n_nodes * degree
        )

    initial_graph = distinct_vectors.selectExpr(
        "node",
        "vector",
        "cast(array() AS array<bigint>) AS others",
        "cast(array() AS array<double>) AS distances",
    )
    graph = iterate(initial_graph, run_iteration, has_converged)
    reverse_neighbours = top_n(
        _explode_edges(graph), ["distance", "node"], degree, ["other"]
    )
    reverse_neighbours = (
        reverse_neighbours.groupBy(F.col("other"))
        .agg(F.collect_list("node"))
        .toDF("node", "chosen_by")
    )
    links = F.array_union("others", F.coalesce("chosen_by", F.array())).alias("links")
    nodes = materialize_and_clean_up(
        spark,
        lambda: graph.join(reverse_neighbours, "node", "left").select(
            "node", "vector", links
        ),
    )
    return NeighbourGraph(nodes, node_mapping, n_nodes, dimension, n_blocks)


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero ``embedding``.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_rows = embeddings.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def get_block_id(node_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(node_col), F.lit(n_blocks))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert ``vectors`` to a matrix with one row per vector. The input must not be empty."""
    return flatten_list_array(vectors)[0].reshape(len(vectors), -1)


def _explode_edges(graph: DataFrame) -> DataFrame:
    return graph.selectExpr(
        "node",
        "inline(arrays_zip(others, distances, fresh)) AS (other, distance, fresh)",
    )


def _assign_random_groups(graph: DataFrame, n_nodes: int, group_size: int) -> DataFrame:
    n_groups = max(ceil(n_nodes / group_size), 1)
    group_ids = (
        F.pmod(F.xxhash64("node", F.lit(n)), F.lit(n_groups)) + n * n_groups
        for n in range(RANDOM_GROUPS)
    )
    return graph.select(
        F.explode(F.array(*group_ids)).alias("centre"),
        "node",
        F.lit(True).alias("fresh"),
    )


def _sample_neighbourhoods(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return the neighbours of each ``centre`` plus its reverse neighbours, resampled to bound the size of hubs."""
    edges = _explode_edges(graph)
    sampled_edges = top_n(
        edges, [F.xxhash64("node", "other", F.lit(seed))], degree, ["other"]
    )
    return (
        edges.select("node", "other", "fresh")
        .union(sampled_edges.select("other", "node", "fresh"))
        .toDF("centre", "node", "fresh")
    )


def _refine_graph(
    graph: DataFrame, members: DataFrame, degree: int, n_blocks: int
) -> DataFrame:
    block_members = members.groupBy(
        get_block_id("centre", n_blocks).alias("block"), "node"
    ).agg(F.collect_list(F.struct("centre", "fresh")).alias("roles"))
    radius = F.coalesce(F.get("distances", degree - 1), F.lit(float("inf")))
    block_vectors = block_members.join(
        graph.select("node", "vector", radius.alias("radius")), "node"
    ).select("block", "node", "vector", "radius", "roles.centre", "roles.fresh")
    candidate_schema = "node bigint, others array<bigint>, distances array<double>"
    candidates = block_vectors.groupBy("block").applyInArrow(
        lambda block: _find_block_candidates(block, degree), candidate_schema
    )
    grouped_graph, grouped_candidates = (
        df.withColumn("block", get_block_id("node", n_blocks)).groupBy("block")
        for df in (graph, candidates)
    )
    graph_schema = f"{candidate_schema}, fresh array<boolean>, vector {graph.schema['vector'].dataType.simpleString()}"
    return grouped_graph.cogroup(grouped_candidates).applyInArrow(
        lambda nodes, block_candidates: _merge_candidates(
            nodes, block_candidates, degree
        ),
        graph_schema,
    )


def _find_block_candidates(block: pa.Table, degree: int) -> pa.Table:
    """Find each node's nearest candidates within the block's neighbourhoods. Distances are squared."""
    nodes = np.asarray(block["node"])
    radii = np.asarray(block["radius"])
    vectors = to_matrix(block["vector"])
    member_matrix, is_new = _build_member_matrix(block)
    off_diagonal = ~np.eye(member_matrix.shape[1], dtype=bool)
    batch_size = max(DISTANCES_PER_BATCH // off_diagonal.size, 1)
    candidates, n_pending = [], 0
    for batch_start in range(0, len(member_matrix), batch_size):
        members = member_matrix[batch_start : batch_start + batch_size]
        new_mask = is_new[batch_start : batch_start + batch_size]
        # Centre on one member to preserve precision for nearby vectors that are far from the origin.
        points = vectors[members].astype(np.float64) - vectors[members[:, :1]]
        squared_norms = np.where(
            members >= 0, np.einsum("cmd,cmd->cm", points, points), np.inf
        )
        distances = (
            -2 * points @ points.transpose(0, 2, 1)
            + squared_norms[:, :, None]
            + squared_norms[:, None, :]
        )
        # Skip pairs where neither member is new; they were compared in an earlier iteration.
        is_candidate = (
            (distances < radii[members][:, :, None])
            & (new_mask[:, :, None] | new_mask[:, None, :])
            & off_diagonal
        )
        centre_idx, source_idx, target_idx = np.nonzero(is_candidate)
        candidates.append(
            (
                members[centre_idx, source_idx],
                members[centre_idx, target_idx],
                distances[is_candidate],
            )
        )
        n_pending += len(centre_idx)
        if n_pending > CANDIDATES_PER_BATCH or batch_start + batch_size >= len(
            member_matrix
        ):
            sources, targets, edge_distances = map(np.concatenate, zip(*candidates))
            nearest = _select_nearest_distinct(sources, targets, edge_distances, degree)
            candidates = [(sources[nearest], targets[nearest], edge_distances[nearest])]
            n_pending = 0
    sources, targets, edge_distances = candidates[0]
    starts, counts = find_equal_runs(sources)
    list_columns = {
        "others": to_list_array(nodes[targets], counts),
        "distances": to_list_array(edge_distances, counts),
    }
    return pa.table({"node": nodes[sources[starts]], **list_columns})


def _build_member_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of member row indices per neighbourhood, padded with -1, and a mask of the new members."""
    (centres, lengths), (new_flags, _) = flatten_list_array(
        block["centre"]
    ), flatten_list_array(block["fresh"])
    order = np.argsort(centres, kind="stable")
    _, sizes = find_equal_runs(centres[order])
    centres = lengths_to_group_ids(sizes)
    rows = lengths_to_group_ids(lengths)[order]
    # Deduplicate mutual neighbours, which are listed twice.
    unique_indices, _ = find_equal_runs(centres << 32 | rows)
    centres = centres[unique_indices]
    rows = rows[unique_indices]
    new_flags = np.logical_or.reduceat(new_flags[order], unique_indices)
    positions = lengths_to_positions(np.bincount(centres))
    member_matrix = np.full((len(sizes), positions.max() + 1), -1, np.int32)
    is_new = np.zeros(member_matrix.shape, bool)
    member_matrix[centres, positions], is_new[centres, positions] = rows, new_flags
    return member_matrix, is_new


def _merge_candidates(nodes: pa.Table, candidates: pa.Table, degree: int) -> pa.Table:
    nodes = nodes.sort_by("node")
    (existing, n_existing), (new, n_new) = flatten_list_array(
        nodes["others"]
    ), flatten_list_array(candidates["others"])
    node_indices = np.searchsorted(
        np.asarray(nodes["node"]), np.asarray(candidates["node"])
    )
    sources = np.concatenate(
        [lengths_to_group_ids(n_existing), np.repeat(node_indices, n_new)]
    )
    targets = np.concatenate([existing, new])
    distances = np.concatenate(
        [flatten_list_array(table["distances"])[0] for table in (nodes, candidates)]
    )
    nearest = _select_nearest_distinct(
        sources, np.unique(targets, return_inverse=True)[1], distances, degree
    )
    counts = np.bincount(sources[nearest], minlength=len(nodes))
    list_columns = {
        "others": targets[nearest],
        "distances": distances[nearest],
        "fresh": nearest >= len(existing),
    }
    list_columns = {
        name: to_list_array(values, counts) for name, values in list_columns.items()
    }
    return pa.table({"node": nodes["node"], **list_columns, "vector": nodes["vector"]})


def _select_nearest_distinct(
    sources: np.ndarray, targets: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's ``k`` shortest edges, sorted by source and distance.

    Duplicate edges keep their first occurrence.
    """
    edge_keys = sources.astype(np.int64) << 32 | targets
    order = np.argsort(edge_keys)
    first_indices = np.minimum.reduceat(order, find_equal_runs(edge_keys[order])[0])
    by_distance = first_indices[np.argsort(distances[first_indices])]
    ranked = np.sort(
        sources[by_distance].astype(np.int64) << 32 | np.arange(len(first_indices))
    )
    return by_distance[
        ranked[lengths_to_positions(find_equal_runs(ranked >> 32)[1]) < k] & 0xFFFFFFFF
    ]
