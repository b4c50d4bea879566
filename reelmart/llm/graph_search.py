"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the nearest nodes visited so far. Each iteration joins the newly added nodes to their
adjacency lists, scores those neighbours in the blocks that store their vectors, and adds any that are closer than
the beam's farthest node. The search converges when no beam changes. No task holds more than one block of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import flatten_list_array, lengths_to_group_ids
from reelmart.llm.neighbour_graph import (
    NeighbourGraph,
    get_block_id,
    to_matrix,
    get_valid_vectors,
)
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import top_n
from reelmart.runtime import iterate, materialize, materialize_and_clean_up

ENTRY_NODES = 32
COMPONENTS_PER_BATCH = 1 << 18
RESULT_SCHEMA = "query bigint, node bigint, distance double"
NEAREST_FIRST = ["distance", "node"]


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam: int = 256,
    min_recall: float = 0.95,
    recall_sample: int = 200,
) -> DataFrame:
    """Find the approximate ``k`` nearest rows for each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double precision;
    ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned. Queries rejected by
    ``get_valid_vectors`` or with a mismatched dimension produce no rows. Duplicate query vectors are searched once.

    Up to ``recall_sample`` queries are also answered by brute force, solely to estimate recall. The ``beam``
    width doubles until that estimate, returned as ``sample_recall``, reaches ``min_recall``.
    """
    spark = queries.sparkSession
    valid_queries = materialize_and_clean_up(
        spark,
        lambda: get_valid_vectors(queries).where(F.size("vector") == graph.dimension),
    )
    query_vectors = materialize_and_clean_up(
        spark,
        lambda: valid_queries.groupBy("vector").agg(F.min("vec_id").alias("query")),
    )
    ground_truth = materialize_and_clean_up(
        spark,
        lambda: _brute_force_knn(
            graph, query_vectors.orderBy(F.xxhash64("query")).limit(recall_sample), k
        ),
    )

    beam_width = max(beam, k + 1)
    while True:
        beams = _search(
            graph,
            query_vectors,
            beam_width,
            max(ENTRY_NODES * beam_width // beam, k + 1),
        )
        recall_df = ground_truth.join(beams, ["query", "node"], "left").agg(
            F.avg(F.col("fresh").isNotNull().cast("int"))
        )
        recall = recall_df.first()[0]
        if (
            recall is None
            or recall >= min_recall
            or ENTRY_NODES * beam_width // beam >= graph.n_nodes
        ):
            break
        beam_width *= 2

    nearest = materialize(
        top_n(beams, NEAREST_FIRST, k + 1, ["query"]).select(
            "query", "node", "distance"
        )
    )
    lowest_ids = top_n(graph.copies, ["vec_id"], k + 1, ["node"])
    top_matches = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "vec_id"))), 1, k + 1
    ).alias("rows")
    results = materialize(
        nearest.join(lowest_ids, "node")
        .groupBy("query")
        .agg(top_matches)
        .join(query_vectors, "query")
    )
    non_self_matches = F.slice(
        F.filter("rows", lambda row: row.vec_id != F.col("vec_id")), 1, k
    )
    ranked = lookup_join(valid_queries, results, "vector").select(
        F.col("vec_id").alias("query_id"), F.posexplode(non_self_matches)
    )
    return ranked.select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        F.col("col.distance").alias("score"),
        F.lit(recall).cast("double").alias("sample_recall"),
    )


def _search(
    graph: NeighbourGraph, query_vectors: DataFrame, beam_width: int, n_entry_nodes: int
) -> DataFrame:
    """Return each query's final beam.

    The search is seeded with random entry nodes, plus the query's own node and its neighbours if the query
    vector is in the graph.
    """
    entry_nodes = [
        row.node
        for row in graph.nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .take(n_entry_nodes)
    ]
    neighbourhood = F.coalesce(F.array_append("links", F.col("node")), F.array())
    seed_nodes = F.array_union(F.lit(entry_nodes).cast("array<bigint>"), neighbourhood)
    initial_candidates = query_vectors.join(graph.nodes, "vector", "left").select(
        "query", seed_nodes.alias("wanted"), F.lit(float("inf")).alias("radius")
    )

    def update_beams(beams: DataFrame, iteration: int) -> DataFrame:
        if not iteration:
            scored = _score_candidates(
                graph, query_vectors, initial_candidates
            ).withColumn("fresh", F.lit(True))
        else:
            scored = _score_candidates(
                graph, query_vectors, _expand_beams(graph, beams, beam_width)
            ).withColumn("fresh", F.lit(True))
            scored = scored.unionByName(beams.withColumn("fresh", F.lit(False)))
        return top_n(scored, NEAREST_FIRST, beam_width, ["query"]).drop("rank_no")

    return iterate(
        initial_candidates,
        update_beams,
        lambda beams, _: beams.where("fresh").isEmpty(),
    )


def _expand_beams(
    graph: NeighbourGraph, beams: DataFrame, beam_width: int
) -> DataFrame:
    """Return each query's next candidates (``wanted``) and the distance cutoff for entering its beam (``radius``)."""
    frontier = beams.where("fresh").join(graph.nodes.select("node", "links"), "node")
    return (
        frontier.unionByName(beams.where("NOT fresh"), allowMissingColumns=True)
        .groupBy("query")
        .agg(
            F.array_except(
                F.flatten(F.collect_list("links")), F.collect_list("node")
            ).alias("wanted"),
            F.when(F.count("*") >= beam_width, F.max("distance"))
            .otherwise(float("inf"))
            .alias("radius"),
        )
    )


def _score_candidates(
    graph: NeighbourGraph, query_vectors: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return distances to candidates within the radius, shuffling each query vector once per relevant block."""
    block = get_block_id("node", graph.n_blocks).alias("block")
    requests = (
        candidates.select("query", "radius", F.explode("wanted").alias("node"))
        .groupBy("query", "radius", block)
        .agg(F.collect_list("node").alias("wanted"))
        .join(query_vectors, "query")
    )
    node_vectors = graph.nodes.select("node", F.col("vector").alias("stored"), block)
    return (
        requests.groupBy("block")
        .cogroup(node_vectors.groupBy("block"))
        .applyInArrow(_compute_block_distances, RESULT_SCHEMA)
    )


def _compute_block_distances(requests: pa.Table, block: pa.Table) -> pa.Table:
    candidate_nodes, counts = flatten_list_array(requests["wanted"])
    request_indices = lengths_to_group_ids(counts)
    distances = np.zeros(len(candidate_nodes))
    if len(candidate_nodes):
        block = block.sort_by("node")
        query_vectors = to_matrix(requests["vector"])
        node_vectors = to_matrix(block["stored"]).astype(np.float64)
        node_indices = np.searchsorted(np.asarray(block["node"]), candidate_nodes)
        chunk_size = max(COMPONENTS_PER_BATCH // node_vectors.shape[1], 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(candidate_nodes), chunk_size)
        ):
            distances[chunk] = _lengths(
                node_vectors[node_indices[chunk]]
                - query_vectors[request_indices[chunk]]
            )
    scored = pa.table(
        {
            "query": requests["query"].take(request_indices),
            "node": candidate_nodes,
            "distance": distances,
        }
    )
    return scored.filter(distances <= np.asarray(requests["radius"])[request_indices])


def _brute_force_knn(graph: NeighbourGraph, sample: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest nodes for each query in a small sample, excluding the query's own node."""
    scanned = graph.nodes.select("node", "vector").mapInArrow(
        partial(_scan, sample.toArrow(), k), RESULT_SCHEMA
    )
    return top_n(scanned.where("distance > 0"), NEAREST_FIRST, k, ["query"]).select(
        "query", "node"
    )


def _scan(
    sample: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        batch = batch.sort_by("node")
        node_vectors = to_matrix(batch["vector"]).astype(np.float64)
        for query in sample.to_pylist():
            distances = _lengths(node_vectors - query["vector"])
            top_indices = np.argsort(distances, kind="stable")[: k + 1]
            query_ids = np.full(len(top_indices), query["query"])
            yield pa.record_batch(
                {
                    "query": query_ids,
                    "node": batch["node"].take(top_indices),
                    "distance": distances[top_indices],
                }
            )


def _lengths(differences: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(differences).sum(axis=1))
