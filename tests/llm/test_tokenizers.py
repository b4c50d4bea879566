"""Test token counts and encodings against the reference tokenizer libraries. The small vocabularies are synthetic."""

import os
import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from reelmart.llm import vocabulary as model_file
from reelmart.llm.piece_codec import BacktrackingEncoder, Decoder, decode, encode
from reelmart.llm.token_counts import ViterbiCounter, count_tokens
from reelmart.llm.vocabulary import BPE, UNIGRAM, Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, column, make_corpus, prose
from tests.support import make_df, get_physical_plan

TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(Random(1), 400),
    " " * 1_001,
    "ab" * 20_000,
    "=" * 5_000,
]

small_texts = st.lists(st.text("aabbc  ▁?é", max_size=30), min_size=1, max_size=8)
small_pieces = st.dictionaries(
    st.text("abc▁", min_size=2, max_size=4), st.integers(-4, -1), max_size=30
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], model_file.DEFAULT_MODEL))
    )


def build_small_model(
    pieces: dict,
    model_type: int,
    byte_fallback=False,
    remove_extra_whitespaces=False,
    add_dummy_prefix=True,
) -> bytes:
    """Build a serialized SentencePiece model. Integer scores make ties frequent."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, model_file.UNKNOWN),
        ("<s>", 0, model_file.CONTROL),
        ("</s>", 0, model_file.CONTROL),
    ]
    entries += [
        (f"<0x{byte:02X}>", 0, model_file.BYTE) for byte in range(256 * byte_fallback)
    ]
    entries += [
        (*piece, model_file.NORMAL)
        for piece in (dict.fromkeys("abc▁", -2) | pieces).items()
    ]
    serialized_entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in entries
    )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces])
    return (
        b"".join(encode_field(1, entry) for entry in serialized_entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


def test_token_counts_match_unigram_tokenizer(spark, vocabulary):
    tokenizer = Unigram([("\0unknown", 0.0), *vocabulary.score_of.items()], unk_id=0)

    def count_expected_tokens(text):
        tokens = tokenizer.tokenize(f" {text}".replace(" ", "▁")) if text else []
        return sum(1 if token.id else len(token.value.encode()) for token in tokens)

    counts_df = count_tokens(make_corpus(spark, TEXTS), vocabulary)
    assert column(counts_df, "n_tokens") == list(map(count_expected_tokens, TEXTS))
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(max_examples=300, deadline=None)
@given(small_pieces, small_texts, st.booleans(), st.booleans(), st.booleans())
def test_token_counts_match_sentencepiece_tie_breaking(
    pieces, texts, byte_fallback, remove_extra_whitespaces, add_dummy_prefix
):
    model = build_small_model(
        pieces, UNIGRAM, byte_fallback, remove_extra_whitespaces, add_dummy_prefix
    )
    (counts,) = ViterbiCounter(Vocabulary.parse(model))(pa.array(texts))
    assert counts.tolist() == [
        len(SentencePieceProcessor(model_proto=model).encode(text)) for text in texts
    ]


def test_encode_and_decode_match_sentencepiece(spark, vocabulary, library):
    round_trip_df = decode(encode(make_corpus(spark, TEXTS), vocabulary), vocabulary)
    expected = [library.encode(text or "") for text in TEXTS]
    assert column(round_trip_df, "ids") == expected
    assert column(round_trip_df, "decoded") == [library.decode(ids) for ids in expected]
    assert "Exchange" not in get_physical_plan(round_trip_df)


def test_encoding_random_piece_sequences_matches_sentencepiece(vocabulary, library):
    rng, pieces = Random(2), list(vocabulary.score_of)
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(3_000)] + [
        " " * n + "x" for n in range(70)
    ]
    assert BacktrackingEncoder(vocabulary)(pa.array(texts))[
        0
    ].to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None)
@given(small_pieces, small_texts, st.booleans(), st.booleans(), st.booleans())
def test_backtracking_matches_sentencepiece_for_any_bpe_model(
    pieces, texts, byte_fallback, remove_extra_whitespaces, add_dummy_prefix
):
    model = build_small_model(
        pieces, BPE, byte_fallback, remove_extra_whitespaces, add_dummy_prefix
    )
    vocab = Vocabulary.parse(model)
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    (ids,) = BacktrackingEncoder(vocab)(pa.array(texts))
    assert ids.to_pylist() == [reference_tokenizer.encode(text) for text in texts]
    assert Decoder(vocab)(ids)[0].to_pylist() == [
        reference_tokenizer.decode(sequence) for sequence in ids.to_pylist()
    ]


def test_decoding_random_ids_matches_sentencepiece(vocabulary, library):
    rng = Random(3)
    token_ids = [
        0,
        1,
        2,
        *(3 + byte for byte in "A é▁🎈".encode()),
        *library.piece_to_id(["▁", "▁▁", "▁a", "in"]),
    ]
    sequences = [rng.choices(token_ids, k=rng.randint(1, 6)) for _ in range(5_000)]
    assert Decoder(vocabulary)(pa.array(sequences))[0].to_pylist() == library.decode(
        sequences
    )


def test_decode_handles_missing_and_out_of_range_ids(spark, vocabulary):
    ids_df = make_df(
        spark,
        "doc_id bigint, ids array<int>",
        enumerate([None, [], [None], [-1], [10**6]]),
    )
    assert column(decode(ids_df, vocabulary), "decoded") == [
        "",
        "",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
    ]


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="merge type"):
        BacktrackingEncoder(Vocabulary.parse(build_small_model({}, UNIGRAM)))
    with pytest.raises(ValueError, match="rewrite characters"):
        Vocabulary.parse(build_small_model({}, BPE) + bytes([0x1A, 3, 0x12, 1, 0]))
