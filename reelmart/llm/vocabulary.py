"""SentencePiece vocabulary parsing, and splitting of texts into independently tokenisable segments."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import to_binary_array, get_string_buffers

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Enum values and field numbers from the SentencePiece model's protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5


class Segments(NamedTuple):
    """Text ``i`` consists of ``distinct[j]`` for each ``j`` in ``sequence[offsets[i]:offsets[i + 1]]``."""

    distinct: list[str]
    sequence: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model's pieces in id order, their scores and types, and its whitespace settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    model_type: int = UNIGRAM
    dummy_prefix: bool = True
    squeeze_spaces: bool = False
    unknown_surface: str = " ⁇ "

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a ``.model`` file on the driver. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as model_file:
            return cls.parse(model_file.read())

    @classmethod
    def parse(cls, model_bytes: bytes) -> Vocabulary:
        """Parse a serialised model. Raises ``ValueError`` for options the operators cannot reproduce exactly."""
        fields = list(_iter_protobuf_fields(model_bytes))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER, NORMALIZER, DENORMALIZER)
        )
        piece_types = tuple(piece.get(PIECE_KIND, NORMAL) for piece in pieces)
        if normalizer.get(CHARACTER_MAP) or denormalizer.get(CHARACTER_MAP):
            raise ValueError(
                "models that rewrite characters before or after tokenising are not supported"
            )
        if trainer.get(SPACE_AS_SUFFIX) or not normalizer.get(ESCAPE_SPACES, True):
            raise ValueError(
                f"only models that mark the start of a word with {SPACE} are supported"
            )
        if USER_DEFINED in piece_types or UNUSED in piece_types:
            raise ValueError("user-defined and unused pieces are not supported")
        return cls(
            pieces=tuple(piece[PIECE_TEXT].decode() for piece in pieces),
            scores=tuple(piece.get(PIECE_SCORE, 0.0) for piece in pieces),
            kinds=piece_types,
            model_type=trainer.get(MODEL_TYPE, UNIGRAM),
            dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(
                UNKNOWN_SURFACE, cls.unknown_surface.encode()
            ).decode(),
        )

    @cached_property
    def score_of(self) -> dict[str, float]:
        """Mapping from piece to score, limited to the normal pieces that can match text."""
        return {
            piece: score
            for piece, score, piece_type in zip(self.pieces, self.scores, self.kinds)
            if piece_type == NORMAL
        }

    @cached_property
    def byte_fallback(self) -> bool:
        """Whether unknown characters are encoded as byte tokens rather than one unknown token per run."""
        return BYTE in self.kinds

    def segments(self, texts: pa.Array) -> Segments:
        """Normalise texts and split them between any two bytes that are never adjacent within a token.

        No token can span such a boundary, so each distinct segment (usually a word) is tokenised only once.
        """
        data, offsets = get_string_buffers(self._normalise(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = (
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return Segments(
            distinct, np.asarray(encoded.indices), np.searchsorted(boundaries, offsets)
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if self.squeeze_spaces:
            texts = pc.replace_substring_regex(
                pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), " " + SPACE), "  +", " "
            )
        if self.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, " ", SPACE)

    @cached_property
    def _joinable(self) -> np.ndarray:
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for piece in map(str.encode, self.score_of):
            for byte_pair in zip(piece, piece[1:]):
                joinable[byte_pair] = True
        if not self.byte_fallback:
            may_be_unknown = [
                byte > 0x7F or chr(byte) not in self.score_of for byte in range(256)
            ]
            joinable |= np.outer(may_be_unknown, may_be_unknown)
        return joinable.ravel()


class BoundedCache(dict):
    """Memoises a function for small keys. Evicts the newest half when full, as frequent keys tend to appear early."""

    LARGEST_KEY_BYTES = 256

    def __init__(self, function: Callable, capacity: int):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key):
        if key.__sizeof__() > self.LARGEST_KEY_BYTES:
            return self._function(key)
        if len(self) >= self._capacity:
            oldest_entries = dict(islice(self.items(), self._capacity // 2))
            self.clear()
            self.update(oldest_entries)
        result = self[key] = self._function(key)
        return result


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            length, offset = _read_varint(message, offset)
            value = message[offset : offset + length]
            offset = offset + length
        elif wire_type == 5:
            value = struct.unpack_from("<f", message, offset)[0]
            offset = offset + 4
        else:
            raise ValueError("not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
