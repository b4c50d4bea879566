"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm.arrays import (
    TextBuffer,
    occurrences,
    lengths_to_group_ids,
    hash_spans,
    hash_windows,
)
from reelmart.llm.columns import sanitize_utf8_text, with_arrow_columns

SYMBOLS = b"#*$%&|<>"
STATISTICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def text_statistics(docs: DataFrame, window: int = 8) -> DataFrame:
    """Add five count columns computed over the full text, with words delimited by ASCII whitespace.

    - ``n_words``: words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters listed in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an n-gram of ``window`` words that occurs more than once in the text.

    All counts are 0 for null or empty text. Each row is processed independently, without a shuffle.
    """
    return with_arrow_columns(
        docs,
        sanitize_utf8_text(),
        partial(_compute_statistics, window),
        STATISTICS_SCHEMA,
    )


def _compute_statistics(window: int, values: pa.Array) -> list[np.ndarray]:
    texts = TextBuffer(values)
    starts, ends = texts.words()
    n_words = texts.per_text(starts)
    word_row_ids = lengths_to_group_ids(n_words)
    continuation_bytes = texts.per_text(np.flatnonzero(texts.bytes & 0xC0 == 0x80))
    word_chars = (
        np.bincount(word_row_ids, ends - starts, texts.count) - continuation_bytes
    )
    n_symbols = texts.per_text(
        np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[texts.bytes])
    )

    offsets = texts.lines()
    has_word = np.diff(np.searchsorted(starts, offsets)) > 0
    line_row_ids = lengths_to_group_ids(texts.per_text(offsets[:-1]))[has_word]
    line_frequencies = occurrences(
        hash_spans(texts.bytes, offsets[:-1], offsets[1:])[has_word], line_row_ids
    )
    n_dup_lines = np.rint(
        np.bincount(line_row_ids, 1 - 1 / line_frequencies, texts.count)
    )

    ngrams, ngram_starts = hash_windows(
        hash_spans(texts.bytes, starts, ends), word_row_ids, window
    )
    repeat_starts = ngram_starts[occurrences(ngrams, word_row_ids[ngram_starts]) > 1]
    in_repeated_ngram = np.zeros(len(starts), bool)
    for shift in range(window):
        in_repeated_ngram[repeat_starts + shift] = True
    return [
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        texts.per_text(starts[in_repeated_ngram]),
    ]
