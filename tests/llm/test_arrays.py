from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm.arrays import (
    TextBuffer,
    build_case_folding_table,
    occurrences,
    hash_spans,
)
from reelmart.llm.columns import SLICE_SIZE, iter_slices
from reelmart.llm.training import minimise
from reelmart.llm.vocabulary import BoundedCache


@given(
    st.lists(
        st.none() | st.text("ab\x00é \n\t\x0b", max_size=40), min_size=2, max_size=6
    )
)
def test_words_split_on_whitespace_and_hashes_match_iff_words_are_equal(values):
    texts = TextBuffer(pa.array(values, pa.string())[1:])
    expected = [(text or "").encode().split() for text in values[1:]]
    starts, ends = texts.words()
    actual = [texts.bytes[start:end].tobytes() for start, end in zip(starts, ends)]
    assert (actual, texts.per_text(starts).tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    hashes = hash_spans(texts.bytes, starts, ends).tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_hash_spans_avoids_polynomial_hash_collision_on_long_words():
    thue_morse = np.array([97 + i.bit_count() % 2 for i in range(1 << 14)], np.uint8)
    assert (
        len(
            set(
                hash_spans(
                    thue_morse, np.array([0, 1 << 13]), np.array([1 << 13, 1 << 14])
                )
            )
        )
        == 2
    )


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3))))
def test_occurrences_are_counted_per_group(pairs):
    hashes, group_ids = np.array(pairs, np.uint64).reshape(-1, 2).T
    assert occurrences(hashes, group_ids).tolist() == [
        Counter(pairs)[pair] for pair in pairs
    ]


def test_case_folding_lowercases_and_keeps_only_letters_and_marks():
    assert (
        "".join(map(chr, build_case_folding_table()[list(map(ord, "ÉΣ7 कि—語"))]))
        == "éσ\0\0कि\0語"
    )


def test_slices_cover_all_values_and_have_bounded_size():
    texts = pa.array(["x" * (SLICE_SIZE // 3), None] * 10)
    chunks = [texts[row_slice] for row_slice in iter_slices(texts)]
    assert pa.concat_arrays(chunks) == texts and max(map(len, chunks)) <= 8


def test_bounded_cache_stays_within_capacity():
    squares = BoundedCache(lambda number: number**2, capacity=10)
    assert [squares[number] for number in range(100)] == [
        number**2 for number in range(100)
    ]
    assert len(squares) <= 10 and 0 in squares
    assert squares[10**999] == 10**1998 and 10**999 not in squares


def test_minimise_converges_on_rosenbrock_function():
    def loss(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert np.allclose(minimise(loss, np.zeros(2), steps=100), 1, atol=1e-4)
