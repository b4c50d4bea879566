"""Metrics for a graph whose nodes are connected by shared group membership.

The input is always the distinct ``memberships`` (``node``, ``group``). Values are propagated from nodes
to groups and back, so a group of n members needs n rows rather than n^2 edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import (
    many_to_many_join,
    find_hot_keys,
    lookup_join,
    materialize_for_size_estimate,
    salted_join,
)
from reelmart.runtime import materialize

ITERATIONS_PER_CHECKPOINT = 5
# Groups with more members than this are never expanded once per member.
LARGE_GROUP_THRESHOLD = 50


def with_group_sizes(memberships: DataFrame) -> DataFrame:
    """Add the group ``size`` to each membership and drop single-member groups."""
    sizes = memberships.groupBy("group").agg(F.expr("count(*) AS size"))
    return materialize(lookup_join(memberships, sizes.where("size > 1"), "group"))


def pagerank(
    nodes: DataFrame,
    memberships: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank ``score`` of all ``nodes``, weighting each edge by the number of shared groups.

    ``memberships`` comes from ``with_group_sizes``. Each node contributes to its groups and receives their
    totals, including its own contribution. A private group per node, with a negative weight, cancels that
    self-contribution. Isolated nodes all have the same score, which is tracked as a scalar.
    """
    degrees = memberships.groupBy("node").agg(
        F.expr("1 / sum(size - 1) AS pays"), F.expr("count(*) AS groups")
    )
    group_edges = lookup_join(memberships, degrees, "node").selectExpr(
        "node", "group", "false AS private", "pays", "1L AS draws"
    )
    edges = materialize(
        group_edges.union(degrees.selectExpr("node", "node", "true", "pays", "-groups"))
    )
    group_key = ["group", "private"]
    hot_nodes = find_hot_keys(edges, ["node"])
    hot_groups = find_hot_keys(edges, group_key)

    num_nodes = max(nodes.count(), 1)
    num_isolated = num_nodes - edges.where("private").count()
    isolated_score = 1 / num_nodes
    scores = edges.where("private").select("node", F.lit(isolated_score).alias("score"))
    for iteration in range(1, iterations + 1):
        isolated_score = (
            1 - damping + damping * num_isolated * isolated_score
        ) / num_nodes
        group_totals = (
            salted_join(edges, scores, ["node"], hot_nodes)
            .groupBy(group_key)
            .agg(F.expr("sum(score * pays) AS paid"))
        )
        contributions = salted_join(edges, group_totals, group_key, hot_groups).groupBy(
            "node"
        )
        scores = contributions.agg(
            F.expr(f"{isolated_score!r}D + {damping!r}D * sum(paid * draws) AS score")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node", "left").fillna({"score": isolated_score})


def count_neighbours(
    memberships: DataFrame, large_group: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return the exact number of distinct ``neighbours`` of each non-isolated node.

    ``memberships`` comes from ``with_group_sizes``. A node's largest group (``home``) is counted by its
    size and never expanded. Nodes in the same set of large groups share a fingerprint (``circle``), and
    the additional neighbours from those groups are computed once per fingerprint. Only the remaining
    neighbours from small groups are computed per node.
    """
    large_filter = f"FILTER (WHERE size > {large_group:d})"
    fingerprint = f"struct(bit_xor(xxhash64(group)) {large_filter}, bit_xor(xxhash64(group, 1)) {large_filter})"
    summary = memberships.groupBy("node").agg(
        F.expr("max(struct(size, group)) AS top"), F.expr(f"{fingerprint} AS circle")
    )
    largest_groups = materialize(
        summary.selectExpr(
            "node", "top.group AS home", "top.size AS home_size", "circle"
        )
    )
    other_groups = materialize_for_size_estimate(
        lookup_join(memberships, largest_groups.drop("home_size"), "node").where(
            "group != home"
        )
    )

    def find_extra_neighbours(groups: DataFrame) -> DataFrame:
        candidates = (
            many_to_many_join(
                memberships.selectExpr("group", "node AS other"), groups, "group"
            )
            .drop("group")
            .distinct()
        )
        group_members = memberships.selectExpr("group AS home", "node AS other")
        return lookup_join(
            materialize(candidates), group_members, ["home", "other"], "left_anti"
        )

    by_fingerprint = materialize_for_size_estimate(
        find_extra_neighbours(
            other_groups.where(F.col("size") > large_group)
            .drop("node", "size")
            .distinct()
        )
    )
    by_node = find_extra_neighbours(
        other_groups.where(F.col("size") <= large_group).drop("size")
    )
    small_group_neighbours = lookup_join(
        by_node, by_fingerprint, ["circle", "other"], "left_anti"
    )

    fingerprint_counts = by_fingerprint.groupBy("circle").agg(
        F.expr("count(*) AS added")
    )
    base_counts = lookup_join(
        largest_groups, fingerprint_counts, "circle", "left"
    ).selectExpr("node", "home_size - 1 + coalesce(added, 0) AS found")
    return (
        base_counts.union(small_group_neighbours.selectExpr("node", "1"))
        .groupBy("node")
        .agg(F.expr("sum(found) AS neighbours"))
    )
