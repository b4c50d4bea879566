"""Word shingle sets sorted by ascending document frequency across the corpus.

Documents are hash-partitioned into blocks. Each block pre-aggregates its shingle counts and packs them into
one row per hash bucket before the shuffle, so even a very common shingle costs only one entry per block.
The counts are summed per bucket, and the frequency ranks are joined back to the blocks to sort each set.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    TextBuffer,
    count_pairs,
    to_binary_array,
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_group_ids,
    hash_spans,
    get_string_buffers,
    hash_windows,
)
from reelmart.llm.columns import iter_slices, sanitize_utf8_text
from reelmart.runtime import get_shuffle_partitions

BLOCK_BYTES = 8 << 20
ROW_BYTES = 32
# Frequencies are quantised to this many levels per doubling, so that the rank fits in a shingle's top byte.
STEPS_PER_DOUBLING = 3


def build_shingle_sets(
    docs: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return each row's ``doc_id``, the ``size`` of its set of ``width``-word shingles, and its ``shared`` shingles.

    ``shared`` packs the shingles that may also occur in another row as ascending 64-bit integers, rarest first.
    It is empty if they make up less than ``threshold_percent`` of the set, since the row then cannot match another.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_utf8_text().alias("text"),
    )
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
        or 0
    )
    n_blocks = max(
        ceil(total_bytes / BLOCK_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    ).groupBy("block")

    partial_counts = blocks.applyInArrow(
        lambda block: _count(block, width, n_blocks),
        "origin bigint, bucket bigint, keys binary, counts binary",
    )
    ranks = partial_counts.groupBy("bucket").applyInArrow(
        _rank_key_frequencies, "origin bigint, bucket bigint, ranks binary"
    )
    return blocks.cogroup(ranks.groupBy("origin")).applyInArrow(
        lambda block, block_ranks: _order_shingles_by_frequency(
            block, block_ranks, width, threshold_percent
        ),
        "doc_id bigint, size bigint, shared binary",
    )


def _count(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count the block's documents containing each shingle, returning one row per hash bucket.

    A hash's high 32 bits select its bucket, and only the low 32 bits are shuffled. Collisions can only overcount.
    """
    unique_hashes, _, shingle_ids = _build_block_sets(block, width)
    buckets = ((unique_hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    starts, lengths = find_equal_runs(buckets)
    keys = unique_hashes.astype(np.uint32)
    counts = np.bincount(shingle_ids).astype(np.uint32)
    offsets = lengths_to_offsets(lengths) * keys.itemsize
    return pa.table(
        {
            "origin": np.full(len(starts), block["block"][0].as_py()),
            "bucket": buckets[starts],
            "keys": to_binary_array(keys, offsets),
            "counts": to_binary_array(counts, offsets),
        }
    )


def _rank_key_frequencies(bucket: pa.Table) -> pa.Table:
    """Return each key's frequency rank in input order. Rank 0 means the key occurs in a single document."""
    keys, offsets = get_string_buffers(bucket["keys"].combine_chunks())
    keys = keys.view(np.uint32)
    counts = get_string_buffers(bucket["counts"].combine_chunks())[0].view(np.uint32)
    order = np.argsort(keys)
    starts, lengths = find_equal_runs(keys[order])
    frequencies = np.add.reduceat(counts[order], starts, dtype=np.int64)
    ranks = np.empty(len(keys), np.uint8)
    ranks[order] = np.repeat(
        np.minimum(np.ceil(STEPS_PER_DOUBLING * np.log2(frequencies)), 127), lengths
    )
    return bucket.select(["origin", "bucket"]).append_column(
        "ranks", to_binary_array(ranks, offsets // keys.itemsize)
    )


def _order_shingles_by_frequency(
    block: pa.Table, block_ranks: pa.Table, width: int, threshold_percent: int
) -> pa.Table:
    unique_hashes, row_ids, shingle_ids = _build_block_sets(block, width)
    ranks, _ = get_string_buffers(
        block_ranks.sort_by("bucket")["ranks"].combine_chunks()
    )
    is_shared = ranks[shingle_ids] > 0
    sizes, n_shared = (
        np.bincount(ids, minlength=len(block)) for ids in (row_ids, row_ids[is_shared])
    )
    is_candidate = 100 * n_shared >= threshold_percent * sizes
    mask = is_shared & is_candidate[row_ids]
    row_ids, shingle_ids = row_ids[mask], shingle_ids[mask]
    shingles = (
        ranks[shingle_ids].astype(np.uint64) << 56 | unique_hashes[shingle_ids] >> 8
    )
    shared = to_binary_array(
        shingles[np.lexsort((shingles, row_ids))],
        lengths_to_offsets(n_shared * is_candidate) * shingles.itemsize,
    )
    return pa.table({"doc_id": block["doc_id"], "size": sizes, "shared": shared})


def _build_block_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted unique shingle hashes, and its distinct (row, hash index) pairs as two arrays."""
    texts = block["text"].combine_chunks()
    hashed_batches = [
        _hash_shingles(texts[batch], width, batch.start) for batch in iter_slices(texts)
    ]
    hashes, row_ids = map(np.concatenate, zip(*hashed_batches))
    order = np.argsort(hashes)
    starts, lengths = find_equal_runs(hashes[order])
    row_ids, shingle_ids, _ = count_pairs(row_ids[order], lengths_to_group_ids(lengths))
    return hashes[order[starts]], row_ids, shingle_ids


def _hash_shingles(
    values: pa.Array, width: int, row_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer(pc.ascii_lower(values))
    starts, ends = texts.words()
    n_words = texts.per_text(starts)
    word_hashes = hash_spans(texts.bytes, starts, ends)
    row_ids = lengths_to_group_ids(n_words) + row_offset
    widths = np.clip(n_words, 1, width)
    shingle_hashes, shingle_row_ids = [], []
    for effective_width in np.unique(widths):
        mask = np.repeat(widths == effective_width, n_words)
        shingles, shingle_starts = hash_windows(
            word_hashes[mask], row_ids[mask], effective_width
        )
        shingle_hashes.append(shingles)
        shingle_row_ids.append(row_ids[mask][shingle_starts])
    return np.concatenate(shingle_hashes), np.concatenate(shingle_row_ids)
