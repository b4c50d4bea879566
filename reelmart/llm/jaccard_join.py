"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering (PPJoin+; Xiao et al., 2008).

When all sets are sorted by ascending global shingle frequency, two similar sets must share a shingle within short
prefixes, so only prefixes are joined. Two sets match if and only if their symmetric difference is small enough. The
length, positional and suffix filters give increasingly tight lower bounds on its size, and each remaining
candidate pair is verified once.

Duplicates are never expanded into pairs. Documents with the same set size and the same shared shingles have the
same matches, and are joined as one *equivalence class*. This covers exact duplicates, and near-duplicates that
differ only in shingles unique to each document. Shingles are compared by their 56-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    find_equal_runs,
    lengths_to_group_ids,
    lengths_to_positions,
    get_string_buffers,
)
from reelmart.llm.columns import iter_slices
from reelmart.llm.shingles import build_shingle_sets
from reelmart.operators.components import connected_components
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.runtime import materialize, materialize_and_clean_up

# Target maximum of prefix entries per join key on each side. Longer posting lists are split into tiles to limit skew.
TILE = 1_000
SIGNATURE = tuple(f"parity{word}" for word in range(8))
SUFFIX_DEPTH = 2
SHINGLE_BYTES = 8


class SimilarPairs(NamedTuple):
    """Result of the similarity join, expressed as links between equivalence classes.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``class_id`` (null if the row cannot match any other).

    ``links`` has ``class_id``, ``other_class_id``, ``overlap`` and ``jaccard``, with one row per matching pair of
    classes. A link applies to all pairs of distinct members; a class of duplicates is paired with itself.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> SimilarPairs:
    """Find all class pairs with a Jaccard similarity of at least ``percent``. See ``find_near_duplicate_groups``."""
    rows, classes = _build_equivalence_classes(docs, width, percent)
    prefix_index = materialize(
        _build_prefix_index(classes.withColumn("group", F.col("id")), percent)
    )
    links = _verified(
        materialize(_find_candidate_pairs(prefix_index, percent)), classes, percent
    )
    self_links = classes.where("alike AND members > 1").select(
        "id", "id", "size", "size", "n_shared"
    )
    links = links.union(self_links).selectExpr(
        "id AS class_id",
        "other_id AS other_class_id",
        "overlap",
        "overlap / (size + other_size - overlap) AS jaccard",
    )
    members = _join_by_digest(rows, classes.select("digest", "id"))
    return SimilarPairs(
        members.selectExpr("doc_id", "size AS n_shingles", "id AS class_id"), links
    )


def count_links(pairs: SimilarPairs) -> DataFrame:
    """Return ``pairs.members`` with ``n_links``, the number of other rows that each row matches."""
    class_sizes = materialize_for_size_estimate(
        pairs.members.groupBy(F.col("class_id").alias("other")).count()
    )
    directed_links = materialize(pairs.links).selectExpr(
        "stack(2, class_id, other_class_id, nullif(other_class_id, class_id), class_id) AS (class_id, other)"
    )
    n_links = F.sum(
        F.col("count") - (F.col("class_id") == F.col("other")).cast("int")
    ).alias("n_links")
    link_counts = materialize_for_size_estimate(
        lookup_join(directed_links.dropna(), class_sizes, "other")
        .groupBy("class_id")
        .agg(n_links)
    )
    return lookup_join(pairs.members, link_counts, "class_id", "left").withColumn(
        "n_links", F.zeroifnull("n_links")
    )


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingles are its distinct n-grams of ``width`` words, with ASCII letters lowercased; a shorter text
    is one shingle. Two documents are linked if their Jaccard similarity is at least ``percent``. Null and blank texts
    have no shingles and remain singletons. Repeated rows are treated as ordinary duplicates, rows that share only
    an id are unrelated, and a null id never represents a group. Other columns are ignored.

    A component only needs enough links to be connected, so neighbours in each posting list are checked first.
    This connects most of a group of any size in linear time; the full join then skips all pairs within a group.
    """

    def build_groups() -> DataFrame:
        rows, classes = _build_equivalence_classes(docs, width, percent)
        spark = docs.sparkSession
        singletons = classes.withColumn("group", F.col("id"))
        neighbour_pairs = materialize_and_clean_up(
            spark,
            lambda: _find_neighbour_pairs(
                _build_prefix_index(singletons, percent), percent
            ),
        )
        links = materialize_and_clean_up(
            spark, lambda: _verified(neighbour_pairs, classes, percent)
        )
        components = _find_components(links)

        grouped = classes.join(components, "id", "left").withColumn(
            "group", F.coalesce("component", "id")
        )
        prefix_index = materialize_and_clean_up(
            spark, lambda: _build_prefix_index(grouped, percent)
        )
        remaining_pairs = materialize_and_clean_up(
            spark,
            lambda: _find_candidate_pairs(prefix_index, percent).join(
                neighbour_pairs, neighbour_pairs.columns, "left_anti"
            ),
        )
        new_links = materialize_and_clean_up(
            spark, lambda: _verified(remaining_pairs, classes, percent)
        )
        if not new_links.isEmpty():
            components = _find_components(links.union(new_links))

        linked = (
            classes.drop("shared")
            .join(components, "id", "left")
            .where("alike OR component IS NOT NULL")
        )
        linked = materialize(
            linked.select(
                "digest", "first_doc", F.coalesce("component", "id").alias("group")
            )
        )
        min_doc_ids = materialize_for_size_estimate(
            linked.groupBy("group").agg(F.min("first_doc").alias("first"))
        )
        labelled = _join_by_digest(
            rows,
            materialize_for_size_estimate(
                lookup_join(linked, min_doc_ids, "group").select("digest", "first")
            ),
        )
        return labelled.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(first, doc_id) AS component_id"
        )

    return materialize_and_clean_up(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    The result is also deduplicated by id. Rows with a null id cannot represent a group and are dropped.
    """
    canonical_ids = (
        find_near_duplicate_groups(docs, width, percent)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def _build_equivalence_classes(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their class ``digest``, and the classes. ``alike`` flags classes whose members match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "the width must be positive, and the percentage above 0 and at most 100"
        )
    digest = F.when(F.length("shared") > 0, F.concat_ws(":", F.md5("shared"), "size"))
    rows = materialize_and_clean_up(
        docs.sparkSession,
        lambda: build_shingle_sets(docs, width, percent).withColumn("digest", digest),
    )
    classes = (
        rows.where("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(
            F.first("shared").alias("shared"),
            F.min("doc_id").alias("first_doc"),
            F.count("*").alias("members"),
        )
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "n_shared": F.expr(f"length(shared) div {SHINGLE_BYTES}"),
            }
        )
        .withColumn(
            "alike",
            100 * F.col("n_shared")
            >= percent * (2 * F.col("size") - F.col("n_shared")),
        )
    )
    return rows.drop("shared"), materialize_and_clean_up(
        docs.sparkSession, lambda: classes
    )


def _join_by_digest(rows: DataFrame, digest_lookup: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows.where("digest IS NOT NULL"), digest_lookup, "digest", "left"
    )
    return joined.unionByName(rows.where("digest IS NULL"), allowMissingColumns=True)


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("id AS node", "other_id AS other")
    ).toDF("id", "component")


def _build_prefix_index(classes: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index: one entry per class and prefix ``shingle``, with ``position`` and suffix signature."""
    schema_ddl = ", ".join(
        f"{name} bigint"
        for name in ("id", "group", "size", "shingle", "position", *SIGNATURE)
    )
    return classes.select("id", "group", "size", "shared").mapInArrow(
        partial(_generate_prefix_entries, percent), schema_ddl
    )


def _generate_prefix_entries(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for classes in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["shared"])
    ):
        shingles, offsets = _unpack_shingle_sets(classes["shared"])
        sizes = np.asarray(classes["size"])
        lengths = np.diff(offsets)
        class_indices = lengths_to_group_ids(lengths)
        # Shingles unique to a document are the rarest, so they occupy the first positions but never match.
        positions = (sizes - lengths)[class_indices] + lengths_to_positions(lengths)
        prefix = np.flatnonzero(
            100 * positions <= (100 - percent) * sizes[class_indices]
        )
        entries = {
            name: classes[name].take(class_indices[prefix])
            for name in ("id", "group", "size")
        }
        entries |= {"shingle": shingles[prefix], "position": positions[prefix]}
        word_indices = (shingles >> 6) % len(SIGNATURE)
        bit_masks = 1 << (shingles & 63)
        for word_index, name in enumerate(SIGNATURE):
            parities = np.bitwise_xor.accumulate(
                np.where(word_indices == word_index, bit_masks, 0)
            )
            entries[name] = (
                parities[offsets[class_indices[prefix] + 1] - 1] ^ parities[prefix]
            )
        yield pa.record_batch(entries)


def _find_neighbour_pairs(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Pair each entry with its predecessor and with the head of its posting list, which has the lowest position."""
    sort_cols = ["shingle", "position", "size", "id"]
    postings = (
        prefix_index.select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    schema_ddl = ", ".join(
        f"{col_prefix}{name} bigint"
        for col_prefix in ("", "other_")
        for name in sort_cols
    )
    return _deduplicate_pairs(
        postings.mapInArrow(_pair_neighbours, schema_ddl).where(
            _passes_length_and_position_filters(percent)
        )
    )


def _pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, lengths = find_equal_runs(np.asarray(batch["shingle"]))
        non_head_indices = np.flatnonzero(lengths_to_positions(lengths))
        names = [*batch.column_names, *(f"other_{name}" for name in batch.column_names)]
        for other_indices in (
            non_head_indices - 1,
            np.repeat(starts, lengths)[non_head_indices],
        ):
            yield pa.record_batch(
                [
                    *batch.take(non_head_indices).columns,
                    *batch.take(other_indices).columns,
                ],
                names,
            )


def _find_candidate_pairs(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Find all cross-group pairs that share a prefix shingle and pass the length, positional and suffix filters.

    In each posting list, only the entries outside the largest group probe for matches.
    """
    largest = F.max(F.struct("count", "group"))
    posting_stats = (
        prefix_index.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            largest.group.alias("largest"),
            F.ceil((F.sum("count") - largest["count"]) / TILE).alias("rows"),
            F.ceil(F.sum("count") / TILE).alias("columns"),
        )
    )
    multi_group_postings = materialize(
        lookup_join(
            prefix_index,
            materialize_for_size_estimate(posting_stats.where("rows > 0")),
            "shingle",
        )
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replicate_col: str
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64("id"), F.col(salt_col))
        return df.withColumn(salt_col, salt).withColumn(
            replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        )

    join_keys = ["shingle", "rows", "columns"]
    probe_side = salt_and_replicate(
        multi_group_postings.where("group != largest"), "rows", "columns"
    )
    index_side = salt_and_replicate(multi_group_postings, "columns", "rows")
    index_side = index_side.toDF(
        *(name if name in join_keys else f"other_{name}" for name in index_side.columns)
    )
    candidates = probe_side.join(index_side.hint("merge"), join_keys).where(
        "other_group = largest OR group < other_group"
    )

    # Suffix filter: every suffix is hashed into the same 512 buckets, and its signature stores the parity of each
    # bucket's size. Each differing parity bit implies at least one unmatched shingle.
    signature_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in SIGNATURE
    )
    passes_suffix_filter = _meets_jaccard_threshold(
        F.col("position") + F.col("other_position") + signature_distance, percent
    )
    return _deduplicate_pairs(
        candidates.where(
            _passes_length_and_position_filters(percent) & passes_suffix_filter
        )
    )


def _passes_length_and_position_filters(percent: int) -> Column:
    """Build the predicate for the length and positional filters.

    All shingles before a pair's first common shingle are unmatched, as is the excess length of the longer suffix.
    """
    size, other_size, position, other_position = map(
        F.col, ("size", "other_size", "position", "other_position")
    )
    positional_bound = (
        position
        + other_position
        + F.abs((size - position) - (other_size - other_position))
    )
    return _meets_jaccard_threshold(
        F.abs(size - other_size), percent
    ) & _meets_jaccard_threshold(positional_bound, percent)


def _meets_jaccard_threshold(n_unmatched: Column, percent: int) -> Column:
    """Check whether two sets with a symmetric difference of size ``n_unmatched`` meet the similarity threshold."""
    return (100 + percent) * n_unmatched <= (100 - percent) * (
        F.col("size") + F.col("other_size")
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(id, other_id) AS id", "greatest(id, other_id) AS other_id"
    ).distinct()


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Return the ``pairs`` that meet the similarity threshold, with both set sizes and their ``overlap``."""
    sets = classes.select("id", "size", "shared")
    other_sets = sets.toDF("other_id", "other_size", "other_shared")
    pairs_with_sets = lookup_join(
        lookup_join(pairs, sets, "id"), other_sets, "other_id", keys_from=pairs
    )
    schema_ddl = (
        "id bigint, other_id bigint, size bigint, other_size bigint, overlap bigint"
    )
    return pairs_with_sets.mapInArrow(partial(_verify_candidates, percent), schema_ddl)


def _verify_candidates(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total_sizes = np.asarray(batch["size"]) + np.asarray(batch["other_size"])
        min_overlaps = -(-percent * total_sizes // (100 + percent))
        overlaps = np.zeros(len(batch), np.int64)
        (left, left_offsets), (right, right_offsets) = _unpack_shingle_sets(
            batch["shared"]
        ), _unpack_shingle_sets(batch["other_shared"])
        for row in range(len(batch)):
            left_set = left[left_offsets[row] : left_offsets[row + 1]]
            right_set = right[right_offsets[row] : right_offsets[row + 1]]
            if (
                _suffix_distance_lower_bound(
                    left_set.data, right_set.data, SUFFIX_DEPTH
                )
                <= len(left_set) + len(right_set) - 2 * min_overlaps[row]
            ):
                overlaps[row] = np.count_nonzero(
                    right_set.take(right_set.searchsorted(left_set), mode="clip")
                    == left_set
                )
        pairs = batch.select(["id", "other_id", "size", "other_size"])
        yield pairs.append_column("overlap", pa.array(overlaps)).filter(
            overlaps >= min_overlaps
        )


def _suffix_distance_lower_bound(
    suffix: memoryview, other: memoryview, depth: int
) -> int:
    """Return a lower bound on the number of unmatched shingles in two sorted suffixes.

    Recursively splits both at a pivot and compares sizes. Unlike the signature, this does not saturate on large sets.
    """
    if not depth or not len(suffix) or not len(other):
        return abs(len(suffix) - len(other))
    mid = len(suffix) // 2
    split_index = bisect_left(other, suffix[mid])
    pivot_found = split_index < len(other) and other[split_index] == suffix[mid]
    left_bound = _suffix_distance_lower_bound(
        suffix[:mid], other[:split_index], depth - 1
    )
    return (
        left_bound
        + (not pivot_found)
        + _suffix_distance_lower_bound(
            suffix[mid + 1 :], other[split_index + pivot_found :], depth - 1
        )
    )


def _unpack_shingle_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_string_buffers(sets)
    return np.require(data.view(np.int64), requirements="A"), offsets // SHINGLE_BYTES
