"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm.arrays import (
    TextBuffer,
    flatten_list_array,
    occurrences,
    lengths_to_offsets,
    lengths_to_group_ids,
    lengths_to_positions,
    hash_spans,
    to_list_array,
    hash_windows,
)
from reelmart.llm.columns import sanitize_utf8_text, with_arrow_columns
from reelmart.llm.training import SampleSize, minimise, sample_features

TRAINING_SAMPLE_SIZE = SampleSize(documents=5_000, text_bytes=24 << 20)

# The fraction of a line's bytes in each class is a feature. An extra class covers all other bytes, such as non-ASCII.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "|/\\<>[]{}=_~^`+@",
    "#*$%&",
)
SENTENCE_ENDS = b".!?\"'"
N_FEATURES = len(BYTE_CLASSES) + 11
# Log odds are clipped to this magnitude to avoid overflow. The effect on the marginals is negligible.
MAX_EMISSION_SCORE = 100.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted line quality CRF.

    ``weights`` map the features of the previous, current and next line to the emission score of the good label.
    ``transitions[a, b]`` is the score of label ``b`` following label ``a``, where 0 is bad and 1 is good.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def __call__(self, values: pa.Array) -> list[np.ndarray | pa.Array]:
        texts = TextBuffer(values)
        features, line_lengths, line_counts = _extract_line_features(texts)
        emissions = (
            _add_context_features((features - self.centre) / self.spread, line_counts)
            @ self.weights
            + self.bias
        )
        marginals, _, _ = forward_backward(emissions, self.transitions, line_counts)
        doc_lengths = np.bincount(lengths_to_group_ids(line_counts), line_lengths)
        score = np.bincount(
            lengths_to_group_ids(line_counts), marginals * line_lengths
        ) / np.maximum(doc_lengths, 1)
        return [
            np.clip(score, 0, 1),
            to_list_array(marginals.astype(np.float32), line_counts),
        ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleSize = TRAINING_SAMPLE_SIZE,
    penalty: float = 3.0,
) -> QualityModel:
    """Fit the CRF to ``labels`` (``doc_id``, ``label``; 1 is good, 0 is bad) by L2-regularised maximum likelihood.

    Each line inherits its document's label. Sampled documents are concatenated in pairs so that the training
    sequences include transitions between labels. With no labelled text, the model scores every line 0.5.
    """
    table = sample_features(
        docs, labels, sample, _extract_flat_features, "features array<float>"
    )
    features, sizes = flatten_list_array(table["features"])
    features = features.reshape(-1, N_FEATURES)
    line_counts = sizes // N_FEATURES
    if not len(line_counts):
        return QualityModel(
            np.zeros(N_FEATURES),
            np.ones(N_FEATURES),
            np.zeros(3 * N_FEATURES),
            0.0,
            np.zeros((2, 2)),
        )
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.1
    inputs = _add_context_features((features - mean) / scale, line_counts)
    line_labels = np.repeat(np.asarray(table["label"]) > 0, line_counts).astype(int)
    sequence_lengths = np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2))
    non_initial = np.flatnonzero(lengths_to_positions(sequence_lengths))
    observed_counts = np.bincount(
        2 * line_labels[non_initial - 1] + line_labels[non_initial], minlength=4
    )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:4]
        bias = params[4]
        weights = params[5:]
        emissions = np.clip(
            inputs @ weights + bias, -MAX_EMISSION_SCORE, MAX_EMISSION_SCORE
        )
        marginals, expected_counts, log_partition = forward_backward(
            emissions, transitions.reshape(2, 2), sequence_lengths
        )
        residuals = marginals - line_labels
        gradient = np.concatenate(
            [
                expected_counts.ravel() - observed_counts,
                [residuals.sum()],
                residuals @ inputs,
            ]
        )
        neg_log_likelihood = (
            log_partition - emissions @ line_labels - transitions @ observed_counts
        )
        return (
            neg_log_likelihood + penalty * (params @ params) / 2,
            gradient + penalty * params,
        )

    fitted_params = minimise(loss, np.zeros(5 + inputs.shape[1]), steps=60)
    return QualityModel(
        mean,
        scale,
        fitted_params[5:],
        fitted_params[4],
        fitted_params[:4].reshape(2, 2),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_scores``, each line's probability of being good, and ``score``, their length-weighted mean.

    Line length is the number of non-whitespace bytes. Null, empty and blank texts score 0. Each row is
    scored independently over all its lines, without a shuffle.
    """
    return with_arrow_columns(
        docs, sanitize_utf8_text(), model, "score double, line_scores array<float>"
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, sequence_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each line's marginal probability of being good, the expected transition counts and the total log Z."""
    positions = lengths_to_positions(sequence_lengths)
    node_potentials = np.stack(
        [
            np.ones(len(emissions)),
            np.exp(np.clip(emissions, -MAX_EMISSION_SCORE, MAX_EMISSION_SCORE)),
        ]
    )
    edge_potentials = np.exp(
        np.clip(transitions, -MAX_EMISSION_SCORE, MAX_EMISSION_SCORE)
    )
    forward = _compute_messages(node_potentials, edge_potentials, positions)
    backward = _compute_messages(
        node_potentials[:, ::-1],
        edge_potentials.T,
        lengths_to_positions(sequence_lengths[::-1]),
    )[:, ::-1]

    non_initial = np.flatnonzero(positions)
    incoming = np.ones_like(node_potentials)
    incoming[:, non_initial] = edge_potentials.T @ forward[:, non_initial - 1]
    beliefs = incoming * backward
    normaliser = beliefs.sum(axis=0)
    expected_counts = edge_potentials * (
        forward[:, non_initial - 1]
        @ (backward[:, non_initial] / normaliser[non_initial]).T
    )
    return (
        beliefs[1] / normaliser,
        expected_counts,
        np.log((incoming * node_potentials).sum(axis=0)).sum(),
    )


def _compute_messages(
    node_potentials: np.ndarray, edge_potentials: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the label distribution at each line, conditioned on the lines up to and including it.

    This is a prefix product of 2 x 2 matrices. Recursive doubling computes it in 20 passes for a million lines.
    """
    products = (
        np.where(positions > 0, edge_potentials[:, :, None], 1.0) * node_potentials
    )
    products /= products.sum(axis=(0, 1))
    stride, pending = 1, np.flatnonzero(positions)
    while len(pending):
        left = products[:, :, pending - stride]
        right = products[:, :, pending]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, pending] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        pending = pending[positions[pending] >= stride]
    return products[0] / products[0].sum(axis=0)


def _add_context_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    previous = np.roll(features, 1, axis=0)
    following = np.roll(features, -1, axis=0)
    offsets = lengths_to_offsets(line_counts)
    previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
    return np.hstack([previous, features, following])


def _extract_flat_features(values: pa.Array) -> list[pa.Array]:
    features, _, line_counts = _extract_line_features(TextBuffer(values))
    return [to_list_array(features.ravel(), line_counts * N_FEATURES)]


def _extract_line_features(
    texts: TextBuffer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's language-independent features, each line's length and each text's line count."""
    offsets = texts.lines()
    line_sizes = np.diff(offsets)
    line_counts = texts.per_text(offsets[:-1])
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    class_ids = byte_to_class[texts.bytes]
    n_classes = len(BYTE_CLASSES) + 1
    class_counts = np.bincount(
        np.repeat(np.arange(len(line_sizes)) * n_classes, line_sizes) + class_ids,
        minlength=len(line_sizes) * n_classes,
    )

    starts, ends = texts.words()
    word_counts = np.diff(np.searchsorted(starts, offsets))
    line_ids = lengths_to_group_ids(word_counts)
    row_ids = lengths_to_group_ids(texts.per_text(starts))
    word_hashes = hash_spans(texts.bytes, starts, ends)
    trigrams, trigram_starts = hash_windows(word_hashes, row_ids, 3)
    is_repeat_start = np.zeros(len(starts), bool)
    is_repeat_start[trigram_starts] = occurrences(trigrams, row_ids[trigram_starts]) > 1
    positions = lengths_to_positions(word_counts)
    is_capitalised = class_ids[starts] == BYTE_CLASSES.index(string.ascii_uppercase)

    def sum_by_line(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids, word_values, len(line_sizes))

    line_lengths = sum_by_line(ends - starts)
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    features = [
        np.sqrt(class_counts.reshape(-1, n_classes) / line_sizes[:, None]),
        word_counts == 0,
        np.log1p(np.minimum(word_counts, 200)),
        np.log1p(np.minimum(line_lengths * inv_word_counts, 40)),
        sum_by_line(is_capitalised) * inv_word_counts,
        sum_by_line(is_capitalised & (positions == 0)),
        sum_by_line(
            np.isin(texts.bytes[ends - 1], list(SENTENCE_ENDS))
            & (positions == word_counts[line_ids] - 1)
        ),
        sum_by_line((word_hashes == np.roll(word_hashes, 1)) & (positions > 0))
        * inv_word_counts,
        sum_by_line(1 - 1 / occurrences(word_hashes, line_ids)) * inv_word_counts,
        sum_by_line(is_repeat_start) * inv_word_counts,
        occurrences(
            hash_spans(texts.bytes, offsets[:-1], offsets[1:]),
            lengths_to_group_ids(line_counts),
        )
        > 1,
    ]
    return np.column_stack(features).astype(np.float32), line_lengths, line_counts
