"""Exact encoding and decoding with a SentencePiece BPE model.

A token sequence is the BPE encoding of a text if and only if every adjacent pair, re-encoded in
isolation, yields the same two tokens. Only one sequence has that property, so the encoder searches
for it from left to right: it takes the longest piece compatible with the previous one, falls back
to shorter pieces, and if none fits, marks the position as failed and backtracks. No position fails
twice, so the running time is linear in the text length.
"""

from __future__ import annotations

from array import array
from itertools import groupby, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    to_list_array,
)
from reelmart.llm.columns import sanitize_utf8_text, with_arrow_columns
from reelmart.llm.vocabulary import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE,
    UNKNOWN,
    BoundedCache,
    Vocabulary,
)

SEGMENT_CACHE_SIZE = 340_000
PAIR_CACHE_SIZE = 340_000
# Decoding with "surrogateescape" maps each invalid UTF-8 byte to one of these surrogates.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of each full text, matching the SentencePiece library without BOS or EOS tokens.

    Null and empty texts produce an empty list. Control token names in a text are treated as plain text, and ties
    between merge scores go to the leftmost merge. Rows are encoded independently, without a shuffle.
    """
    return with_arrow_columns(
        docs, sanitize_utf8_text(), BacktrackingEncoder(vocabulary), "ids array<int>"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column and add the resulting text as ``decoded``.

    Null and empty lists decode to an empty string. Control tokens are skipped, each byte token that is invalid
    UTF-8 becomes U+FFFD, and null or out-of-vocabulary ids are treated as the unknown token.
    """
    return with_arrow_columns(df, F.col("ids"), Decoder(vocabulary), "decoded string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""
    encoder = BacktrackingEncoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encoder(texts)
        return [ids, *decoder(ids)]

    return with_arrow_columns(
        docs, sanitize_utf8_text(), encode_and_decode, "ids array<int>, decoded string"
    )


class BacktrackingEncoder:
    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.model_type != BPE:
            raise ValueError("the model is not of the merge type")
        if not all(
            character in vocabulary.score_of
            for character in set("".join(vocabulary.score_of))
        ):
            raise ValueError("the model has pieces whose characters are not pieces")
        self._vocabulary = vocabulary
        self._id_of = {piece: token for token, piece in enumerate(vocabulary.pieces)}
        self._lengths = [len(piece) for piece in vocabulary.pieces]

        # A piece that BPE does not produce from its own text cannot appear in any encoding.
        reachable_pieces = {
            piece for piece in vocabulary.score_of if self._merge(piece) == [piece]
        }
        self._next_shorter = [None] * len(vocabulary.pieces)
        self._backwards = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece in reachable_pieces:
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self._next_shorter[self._id_of[piece]] = next(
                (self._id_of[p] for p in prefixes if p in reachable_pieces), None
            )
            self._backwards.add_word(piece[::-1], self._id_of[piece])
        self._backwards.make_automaton()
        self._characters = frozenset(
            piece for piece in reachable_pieces if len(piece) == 1
        )
        self._compatible = BoundedCache(self._survives_merging, PAIR_CACHE_SIZE)
        self._encoded = BoundedCache(self._encode_segment, SEGMENT_CACHE_SIZE)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        segments = self._vocabulary.segments(texts)
        packed_ids = pa.array(
            list(map(self._encoded.__getitem__, segments.distinct)), pa.binary()
        )
        data, offsets = get_string_buffers(packed_ids.take(segments.sequence))
        ids = data.view(np.intc)
        return [to_list_array(ids, np.diff(offsets[segments.offsets]) // ids.itemsize)]

    def _encode_segment(self, segment: str) -> bytes:
        if self._characters.issuperset(segment):
            return array("i", self._search(segment)).tobytes()
        ids = array("i")
        for in_vocabulary, characters in groupby(
            segment, self._characters.__contains__
        ):
            run = "".join(characters)
            if in_vocabulary:
                ids.extend(self._search(run))
            elif self._vocabulary.byte_fallback:
                ids.extend(self._id_of[f"<0x{byte:02X}>"] for byte in run.encode())
            else:
                ids.append(self._vocabulary.kinds.index(UNKNOWN))
        return ids.tobytes()

    def _search(self, text: str) -> list[int]:
        # Positions are indexed from the last character because the automaton scans the reversed text. Its
        # first match at each position is then the longest piece that starts there.
        longest_matches, last_position = [], -1
        for position, token in self._backwards.iter(text[::-1]):
            if position != last_position:
                longest_matches.append(token)
                last_position = position
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens = []
        remaining = len(text)
        token = longest_matches[remaining - 1]
        while True:
            next_remaining = remaining - lengths[token]
            if not failed_bitset[next_remaining >> 3] >> (next_remaining & 7) & 1 and (
                not tokens or compatible[tokens[-1] << 32 | token]
            ):
                tokens.append(token)
                if not next_remaining:
                    return tokens
                remaining = next_remaining
                token = longest_matches[next_remaining - 1]
                continue
            token = next_shorter[token]
            while token is None:
                failed_bitset[remaining >> 3] |= 1 << (remaining & 7)
                previous = tokens.pop()
                remaining = remaining + lengths[previous]
                token = next_shorter[previous]

    def _survives_merging(self, packed_pair: int) -> bool:
        pieces = [
            self._vocabulary.pieces[token] for token in divmod(packed_pair, 1 << 32)
        ]
        return self._merge("".join(pieces)) == pieces

    def _merge(self, text: str) -> list[str]:
        """Repeatedly merge the highest-scoring adjacent pair, choosing the leftmost on ties."""
        get_score = self._vocabulary.score_of.get
        parts = list(text)
        scores = [get_score(left + right, -inf) for left, right in pairwise(parts)]
        while scores and (best_score := max(scores)) > -inf:
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del scores[index]
            if index > 0:
                scores[index - 1] = get_score(parts[index - 1] + parts[index], -inf)
            if index < len(scores):
                scores[index] = get_score(parts[index] + parts[index + 1], -inf)
        return parts


class Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown = vocabulary.kinds.index(UNKNOWN)
        entries = list(zip(vocabulary.pieces, vocabulary.kinds))
        strip_leading_space = vocabulary.dummy_prefix or vocabulary.squeeze_spaces
        leading_entries = [
            (piece.removeprefix(SPACE) if strip_leading_space else piece, kind)
            for piece, kind in entries
        ]
        # The second half holds the bytes to use when a token is at the start of a text.
        self._surfaces = pa.array(
            [self._surface(*entry) for entry in entries + leading_entries], pa.binary()
        )
        self._is_control = np.array(vocabulary.kinds) == CONTROL
        self._is_silent = (
            self._is_control
            | (np.array(vocabulary.pieces) == SPACE) & vocabulary.squeeze_spaces
        )

    def __call__(self, lists: pa.Array) -> list[pa.Array]:
        vocab_size = len(self._vocabulary.pieces)
        ids = np.array(pc.list_flatten(lists).fill_null(self._unknown), np.int64)
        ids[(ids < 0) | (ids >= vocab_size)] = self._unknown
        offsets = lengths_to_offsets(
            np.asarray(pc.list_value_length(lists).fill_null(0))
        )
        control_positions = np.flatnonzero(self._is_control[ids])
        for start, end in pairwise(offsets.tolist()):
            for index in range(start, end):
                ids[index] += vocab_size
                if not self._is_silent[ids[index] - vocab_size]:
                    break

        # Split at control tokens so that bytes on either side are not decoded as one character.
        boundaries = np.union1d(offsets, control_positions)
        data, token_offsets = get_string_buffers(self._surfaces.take(ids))
        parts = pa.array(
            map(
                _decode_utf8,
                to_binary_array(data, token_offsets[boundaries]).to_pylist(),
            ),
            pa.string(),
        )
        return [
            pc.binary_join(
                to_list_array(parts, np.diff(np.searchsorted(boundaries, offsets))), ""
            )
        ]

    def _surface(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        if kind == UNKNOWN:
            return self._vocabulary.unknown_surface.encode()
        return piece.replace(SPACE, " ").encode() if kind == NORMAL else b""


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )
