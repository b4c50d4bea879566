"""Token counting for a unigram vocabulary, using Viterbi search without materialising the tokens."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm.arrays import lengths_to_offsets
from reelmart.llm.columns import sanitize_utf8_text, with_arrow_columns
from reelmart.llm.vocabulary import BoundedCache, Vocabulary

# Unigram tokenizers score an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
SEGMENT_CACHE_SIZE = 600_000


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the highest-scoring segmentation of the full text.

    As in standard unigram tokenizers, ties are broken in favour of the longest last piece. A character with
    no piece of its own is unknown: it counts as one token per UTF-8 byte if the vocabulary has byte fallback,
    and otherwise consecutive unknown characters count as one token. Scores are summed in double precision.

    Null and empty texts have 0 tokens. Each row, including duplicates, is counted independently, without a shuffle.
    """
    return with_arrow_columns(
        docs, sanitize_utf8_text(), ViterbiCounter(vocabulary), "n_tokens bigint"
    )


class ViterbiCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.score_of.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(
            piece for piece in vocabulary.score_of if len(piece) == 1
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.score_of.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._counts = BoundedCache(self._count, SEGMENT_CACHE_SIZE)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        segments = self._vocabulary.segments(texts)
        counts = np.fromiter(map(self._counts.__getitem__, segments.distinct), np.int64)
        return [
            np.diff(lengths_to_offsets(counts[segments.sequence])[segments.offsets])
        ]

    def _count(self, segment: str) -> int:
        # Matches are ordered by end index, longest first, so the strict comparison keeps the longest piece on a tie.
        matches = self._automaton.iter(segment)
        if not self._characters.issuperset(segment):
            matches = merge(matches, self._unknowns(segment), key=itemgetter(0))
        best_scores = [0.0] + [-inf] * len(segment)
        counts = [0] * len(best_scores)
        unknown_run_end = -1
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_tokens:
                    n_tokens = int(unknown_run_end != last_index)
                    unknown_run_end = end
                best_scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[-1]

    def _unknowns(self, segment: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield a match for each unknown character. A token count of 0 means one token per consecutive run."""
        for index, character in enumerate(segment):
            if character not in self._characters:
                n_tokens = (
                    len(character.encode()) if self._vocabulary.byte_fallback else 0
                )
                yield index, (1, self._unknown_score, n_tokens)
