"""Exact similarity joins on edit distance and Jaccard similarity that compare only candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import (
    JoinType,
    many_to_many_join,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from reelmart.operators.ordering import first_per_key, add_group_row_numbers
from reelmart.runtime import materialize, get_shuffle_partitions

# Windows overlap so that most of any short word falls within a single window.
WINDOW_CHARACTERS = 12
WINDOW_STEP = 6
_WINDOW_KEY = ("window_no", "piece")


def find_nearest_texts(
    queries: DataFrame, reference: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the ``nearest`` reference text within ``max_edits`` and its ``distance`` per distinct query ``text``.

    Ties are broken by code point order. Both columns are null if there is no match.

    If two texts within k edits are split into windows at the same positions, each pair of windows can be
    made equal by deleting k characters from each. Any single window therefore finds all matches, so each
    query uses its most selective window as the blocking key, which avoids joining on common words.

    All joins are sort-merge joins. Each text expands to hundreds of signatures, but the planner estimates
    them to be no larger than the texts and, without hints, would collect them on the driver to broadcast.
    """
    # Each substring expands to dozens of signatures, so use more partitions than the input size suggests.
    num_partitions = get_shuffle_partitions(reference.sparkSession)
    queries = materialize(
        queries.select("text", F.monotonically_increasing_id().alias("id"))
    )
    query_windows = _extract_text_windows(queries).repartition(num_partitions, "piece")
    probes = materialize(
        _generate_deletion_signatures(query_windows, max_edits).select(
            "id", "window_no", "signature"
        )
    )
    reference_windows = _extract_text_windows(reference, slack=max_edits)
    window_counts = (
        reference_windows.groupBy(*_WINDOW_KEY)
        .agg(F.expr("count(*) AS texts"))
        .repartition(num_partitions, "piece")
    )
    query_signatures = probes.select("signature").distinct()
    index = materialize(
        _generate_deletion_signatures(window_counts, max_edits).join(
            query_signatures.hint("merge"), "signature"
        )
    )

    signature_counts = index.groupBy("signature").agg(F.expr("sum(texts) AS texts"))
    costs = _lookup_join_without_broadcast(
        probes, signature_counts, ["signature"], "left"
    ).groupBy("id", "window_no")
    best_windows = first_per_key(
        costs.agg(F.expr("coalesce(sum(texts), 0) AS cost")),
        ["id"],
        ["cost", "window_no"],
    )
    selected_probes = probes.join(best_windows.hint("merge"), ["id", "window_no"])
    matched_windows = selected_probes.join(
        index.hint("merge"), ["signature", "window_no"]
    )
    blocking_keys = (
        matched_windows.select("id", *_WINDOW_KEY)
        .distinct()
        .join(queries.hint("merge"), "id")
    )

    candidates = _lookup_join_without_broadcast(
        reference_windows.withColumnRenamed("text", "nearest"),
        blocking_keys,
        _WINDOW_KEY,
    )
    distances = candidates.select(
        "text", "nearest", F.levenshtein("text", "nearest", max_edits).alias("distance")
    )
    best_matches = first_per_key(
        distances.where("distance >= 0"), ["text"], ["distance", "nearest"]
    )
    return queries.join(best_matches.hint("merge"), "text", "left").select(
        "text", "nearest", "distance"
    )


def _lookup_join_without_broadcast(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, but never broadcast either side, regardless of its estimated size."""
    return salted_join(df, lookup_df.hint("merge"), on, find_hot_keys(df, on), how)


def _extract_text_windows(texts: DataFrame, slack: int = 0) -> DataFrame:
    """Return one row per text and window, with the substring padded to the window width as ``piece``.

    Windows are generated as if each text were ``slack`` characters longer.
    """
    window_no_expr = f"explode(sequence(0, int((length(text) + {slack} - 1) div {WINDOW_STEP}))) AS window_no"
    substring_expr = f"rpad(substr(text, window_no * {WINDOW_STEP} + 1, {WINDOW_CHARACTERS}), {WINDOW_CHARACTERS}) AS piece"
    return texts.selectExpr("*", window_no_expr).selectExpr("*", substring_expr)


def _generate_deletion_signatures(windows: DataFrame, num_deletions: int) -> DataFrame:
    """Hash every variant of each window's ``piece`` obtained by deleting ``num_deletions`` characters."""
    variants = windows.selectExpr("*", "piece AS rest", "1 AS start")
    for _ in range(num_deletions):
        variants = (
            variants.selectExpr(
                "*",
                f"explode(sequence(start, {WINDOW_CHARACTERS - num_deletions + 1})) AS cut",
            )
            # Skip duplicates: every deletion within a run of identical characters yields the same variant.
            .where(
                "cut = start OR substr(rest, cut, 1) != substr(rest, cut - 1, 1)"
            ).selectExpr(
                *windows.columns,
                "overlay(rest PLACING '' FROM cut FOR 1) AS rest",
                "cut AS start",
            )
        )
    return variants.selectExpr(
        *windows.columns, "xxhash64(window_no, rest) AS signature"
    )


def find_similar_sets(
    items: DataFrame, threshold: Fraction = Fraction(1, 2), min_size: int = 1
) -> DataFrame:
    """Find all set pairs with Jaccard similarity >= ``threshold``, given distinct (``set_id``, ``item``) rows.

    Returns ``set_a`` < ``set_b``, the number of ``shared`` items and the ``similarity``.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007): with items sorted by ascending frequency, similar
    sets must share an item in their prefixes. Very frequent items sort last and generate no
    candidates. Sets are never collected into arrays, so they can be of any size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ranked_items = _order_items_by_frequency(materialize(items), min_size)
    probes = many_to_many_join(
        materialize(_generate_candidate_pairs(ranked_items, threshold)),
        ranked_items.select("set_id", "item"),
        "set_id",
    )
    shared_items = lookup_join(
        probes,
        ranked_items.selectExpr("set_id AS partner", "item"),
        ["partner", "item"],
        "left_semi",
    )
    return (
        shared_items.groupBy("set_id", "partner", "sizes")
        .agg(F.expr("count(*) AS shared"))
        .where(_ratio_at_least_sql("shared", threshold, of="sizes - shared"))
        .selectExpr(
            "least(set_id, partner) AS set_a",
            "greatest(set_id, partner) AS set_b",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )


def _order_items_by_frequency(items: DataFrame, min_size: int) -> DataFrame:
    """Add each item's set ``size`` and the number of items ``remaining`` from it to the end of the sorted set.

    Items that occur in only one set would sort first and cannot match, so they are dropped.
    """
    set_sizes = (
        items.groupBy("set_id")
        .agg(F.expr("count(*) AS size"))
        .where(F.col("size") >= min_size)
    )
    item_counts = (
        items.groupBy("item").agg(F.expr("count(*) AS uses")).where("uses > 1")
    )
    shared_items = lookup_join(
        lookup_join(items, item_counts, "item"), set_sizes, "set_id", keys_from=items
    )
    return materialize(
        add_group_row_numbers(
            shared_items, ["set_id"], [F.desc("uses"), "item"], "remaining"
        )
    )


def _generate_candidate_pairs(
    ranked_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return set pairs that share an item at which both have enough items remaining to reach the threshold."""
    min_overlap_ratio = threshold / (1 + threshold)
    larger_set_prefixes = ranked_items.where(
        _ratio_at_least_sql("remaining", threshold, of="size")
    )
    smaller_set_prefixes = ranked_items.where(
        _ratio_at_least_sql("remaining", min_overlap_ratio, of="2 * size")
    )
    prefix_matches = many_to_many_join(
        larger_set_prefixes.selectExpr(
            "item", "struct(size, set_id) AS larger", "remaining AS remaining_in_larger"
        ),
        smaller_set_prefixes.selectExpr(
            "item", "struct(size, set_id) AS smaller", "remaining"
        ),
        "item",
    )
    return (
        prefix_matches.where("smaller < larger")
        .selectExpr("*", "smaller.size + larger.size AS sizes")
        .where(
            _ratio_at_least_sql(
                "least(remaining, remaining_in_larger)", min_overlap_ratio, of="sizes"
            )
        )
        .selectExpr("smaller.set_id", "larger.set_id AS partner", "sizes")
        .distinct()
    )


def _ratio_at_least_sql(part: str, min_ratio: Fraction, of: str) -> str:
    """Build ``part / of >= min_ratio`` in SQL with integer arithmetic, so pairs exactly at the threshold are kept."""
    return f"({part}) * {min_ratio.denominator} >= ({of}) * {min_ratio.numerator}"
