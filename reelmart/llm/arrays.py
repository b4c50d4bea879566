"""Numpy helpers for the work inside a task: ragged arrays, and texts as arrays of bytes."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINE_FEED = 10
# The constants of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """The group of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """The place of each element in its group, from 0."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def count_pairs(
    owners: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (owner, item) pairs in order, and how often each occurs. Items must fit 32 bits."""
    pairs = np.sort(owners << 32 | items.astype(np.int64), axis=None)
    starts, counts = find_equal_runs(pairs)
    pairs = pairs[starts]
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists, and each list's length. A null list is empty."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0), np.int64
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, which must not be null, and their offsets."""
    _, offsets, data = strings.buffers()
    width = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, width)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of ``string_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, read eight bytes at a time."""
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    eight_from = np.ndarray(data.nbytes + 1, "<u8", padded, strides=(1,))
    hashes = (
        mix64(eight_from[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )

    longer = np.flatnonzero(lengths > 8)
    more = (lengths[longer] - 1) // 8
    span = np.repeat(longer, more)
    skip = 8 * lengths_to_positions(more) + 8
    rest = (
        eight_from[starts[span] + skip]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - skip, 8)]
    )
    hashes[longer] += np.add.reduceat(
        mix64(mix64(rest) + skip.astype(np.uint64)), lengths_to_offsets(more)[:-1]
    )
    return hashes


def hash_windows(
    hashes: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of every ``width`` consecutive hashes that have one owner."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined = combined * GOLDEN + hashes[shift : shift + count]
    starts = np.flatnonzero(owners[:count] == owners[width - 1 : width - 1 + count])
    return mix64(combined[starts]), starts


def occurrences(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """How often each hash occurs under its owner."""
    keys = hashes + owners.astype(np.uint64) * GOLDEN
    order = np.argsort(keys)
    _, lengths = find_equal_runs(keys[order])
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(lengths, lengths)
    return counts


def build_case_folding_table(digits: bool = False) -> np.ndarray:
    """A table by code point: the lower case of letters, marks and perhaps ``digits``, and 0 for all else."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = points.view("U1")
    kept = np.char.isalnum(characters) if digits else np.char.isalpha(characters)
    kept[
        [
            point
            for point in range(0x20000)
            if unicodedata.category(chr(point))[0] == "M"
        ]
    ] = True
    folded = np.where(kept, points, 0)
    capitals = np.flatnonzero(kept & np.char.isupper(characters))
    folded[capitals] = [ord(chr(point).lower()[0]) for point in capitals]
    return folded


class TextBuffer:
    """Some texts as one array of UTF-8 bytes. Each is followed by a line feed, and null is empty."""

    def __init__(self, texts: pa.Array):
        self.count = len(texts)
        self._ended = pc.binary_join_element_wise(texts.fill_null(""), "", "\n")
        self.bytes, self.offsets = get_string_buffers(self._ended)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of bytes between ASCII white space."""
        return find_true_runs(
            (self.bytes != ord(" "))
            & ((self.bytes < ord("\t")) | (self.bytes > ord("\r")))
        )

    def lines(self) -> np.ndarray:
        """The offsets of the lines, each with its line feed. Every text has at least one."""
        return np.concatenate([[0], np.flatnonzero(self.bytes == LINE_FEED) + 1])

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte ``positions`` lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """All code points, and how many each text has with its line feed."""
        points = np.frombuffer(self.bytes.tobytes().decode().encode("utf-32-le"), "<u4")
        return points, np.asarray(pc.utf8_length(self._ended), np.int64)
