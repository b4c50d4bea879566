"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a text contributes
the dot product of their factors. This captures interactions that a linear model cannot, such as an insult and a
group name that are only toxic together. The pairwise sum takes time linear in the number of terms (Rendle, 2010).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmart.llm.arrays import (
    TextBuffer,
    count_pairs,
    find_equal_runs,
    build_case_folding_table,
    lengths_to_offsets,
    lengths_to_group_ids,
    hash_spans,
    to_list_array,
    find_true_runs,
)
from reelmart.llm.columns import sanitize_utf8_text, with_arrow_columns
from reelmart.llm.training import (
    SampleSize,
    SparseRows,
    minimise,
    sample_features,
    sigmoid,
)

TRAINING_SAMPLE_SIZE = SampleSize(documents=16_000, text_bytes=48 << 20)
HASH_BITS = 31
STEM_LENGTHS = (4, 6)
# Cap on a term's value, log2(1 + count), so that document length alone cannot make a mild word toxic.
MAX_TERM_VALUE = 3.0
# Terms with a parameter norm up to this start the second fit at zero, and stay there unless they can reduce the loss.
NORM_SMOOTHING = 0.1
# Matrix entries multiplied per block, sized to fit in the CPU cache.
BLOCK_ENTRIES = 1 << 17

ArrowLists = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine.

    ``weights[i]`` and ``factors[:, i]`` are the parameters of the hashed term ``terms[i]``. Other terms are ignored.
    """

    folding: np.ndarray
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def __call__(self, values: pa.Array) -> list[np.ndarray]:
        term_matrix = _build_term_matrix(*_hash_terms(self.folding, values), self.terms)
        return [sigmoid(_log_odds(term_matrix, self.bias, self.weights, self.factors))]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleSize = TRAINING_SAMPLE_SIZE,
    rank: int = 4,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a factorization machine with logistic loss to ``labels`` (``doc_id``, ``label``; 1 is toxic, 0 is not).

    Terms are lowercased alphanumeric tokens and their prefix stems, which match inflected forms. Each term found
    in more than one sampled text gets a weight and ``rank`` factors. The group lasso ``penalty`` is scaled up
    for less informative terms and shrinks most terms to zero, so that long texts do not accumulate noise.
    With no labelled text, the model scores every text 0.
    """
    folding = build_case_folding_table(digits=True)
    feature_schema = "terms array<int>, counts array<tinyint>"
    table = sample_features(
        docs, labels, sample, partial(_hash_terms, folding), feature_schema
    )
    is_toxic = np.asarray(table["label"]) > 0
    if not len(is_toxic):
        return ToxicityModel(
            folding, np.zeros(0, np.int32), -np.inf, np.zeros(0), np.zeros((rank, 0))
        )
    terms, importances = _select_shared_terms(table["terms"], is_toxic)
    term_matrix = _build_term_matrix(table["terms"], table["counts"], terms)
    bias, params = _fit(
        term_matrix, is_toxic, rank, penalty / np.maximum(importances, 0.25)
    )
    is_nonzero = params.any(axis=0)
    return ToxicityModel(
        folding, terms[is_nonzero], bias, params[0, is_nonzero], params[1:, is_nonzero]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text as a whole is toxic.

    Null and empty texts get the same score as any text with no known terms. Term frequencies are log-scaled
    and capped at ``MAX_TERM_VALUE``. Each row is scored independently, without a shuffle.
    """
    return with_arrow_columns(docs, sanitize_utf8_text(), model, "score double")


def _fit(
    term_matrix: SparseRows, is_toxic: np.ndarray, rank: int, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the fitted bias and a matrix with one column per term, holding its weight followed by its factors."""
    # Factors near zero have almost no gradient, so a heavily smoothed penalty lets them grow before pruning.
    full_objective = _Objective(term_matrix, is_toxic, penalties.astype(np.float32))
    initial_params = (
        np.random.default_rng(0)
        .normal(0, 0.01, (rank + 1, len(penalties)))
        .astype(np.float32)
    )
    bias, params = full_objective.minimised(
        0.0, initial_params * full_objective.scales, rounding=1.0, steps=50
    )

    # With little smoothing, a term stays at zero unless its gradient norm exceeds its penalty, so only the
    # active set needs optimising.
    params, is_active = (
        params.astype(float),
        np.linalg.norm(params, axis=0) > NORM_SMOOTHING,
    )
    params[:, ~is_active] = 0
    while True:
        mask = is_active[term_matrix.columns]
        new_column_ids = np.cumsum(is_active) - 1
        active_matrix = SparseRows(
            term_matrix.count,
            term_matrix.rows[mask],
            new_column_ids[term_matrix.columns[mask]],
            term_matrix.values[mask],
        )
        active_objective = _Objective(active_matrix, is_toxic, penalties[is_active])
        bias, params[:, is_active] = active_objective.minimised(
            bias, params[:, is_active], rounding=0.01, steps=150
        )
        should_activate = ~is_active & (
            np.linalg.norm(full_objective.misfit(bias, params)[2], axis=0) > penalties
        )
        if not should_activate.any():
            return bias, params
        is_active |= should_activate


class _Objective:
    """The factorization machine's regularised logistic loss, evaluated at the precision of the given parameters."""

    def __init__(
        self, term_matrix: SparseRows, is_toxic: np.ndarray, penalties: np.ndarray
    ):
        self._toxic, self._penalties = is_toxic, penalties
        order = np.argsort(term_matrix.columns)
        doc_freqs = np.bincount(term_matrix.columns, minlength=len(penalties))
        self._by_text = _BlockedMatrix(
            term_matrix.lengths(), term_matrix.columns, term_matrix.values
        )
        self._by_term = _BlockedMatrix(
            doc_freqs, term_matrix.rows[order], term_matrix.values[order]
        )
        # Diagonal preconditioning: frequent terms take smaller steps, which evens out the curvature.
        self.scales = 1 / np.sqrt(
            1 + self._by_term.times(np.ones(term_matrix.count, penalties.dtype), 2) / 20
        )
        self._bias_scale = (1 + term_matrix.count / 20) ** -0.5

    def misfit(
        self, bias: float, params: np.ndarray
    ) -> tuple[float, float, np.ndarray]:
        """Return the unregularised loss and its gradients with respect to ``bias`` and ``params``."""
        factors = params[1:]
        sums, self_interactions = self._by_text.products(
            params, (factors**2).sum(axis=0)
        )
        log_odds = (
            bias + sums[0] + ((sums[1:] ** 2).sum(axis=0) - self_interactions) / 2
        ).astype(float)
        residuals = (sigmoid(log_odds) - self._toxic).astype(params.dtype)
        gradient, self_interactions = self._by_term.products(
            np.vstack([residuals, residuals * sums[1:]]), residuals
        )
        gradient[1:] -= factors * self_interactions
        return (
            np.logaddexp(0, log_odds).sum() - log_odds[self._toxic].sum(),
            residuals.sum(),
            gradient,
        )

    def minimised(
        self, bias: float, initial_params: np.ndarray, rounding: float, steps: int
    ) -> tuple[float, np.ndarray]:
        def unpack(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
            return (
                float(flat_params[-1]) * self._bias_scale,
                flat_params[:-1].reshape(initial_params.shape) * self.scales,
            )

        def loss(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
            bias, params = unpack(flat_params)
            value, bias_gradient, gradient = self.misfit(bias, params)
            norms = np.sqrt((params**2).sum(axis=0) + rounding**2)
            value += (self._penalties * norms).sum(dtype=float) + (params[1:] ** 2).sum(
                dtype=float
            ) / 2
            gradient[1:] += params[1:]
            gradient += self._penalties / norms * params
            return value, np.append(
                gradient * self.scales, bias_gradient * self._bias_scale
            )

        flat_params = np.append(
            initial_params / self.scales, bias / self._bias_scale
        ).astype(initial_params.dtype)
        return unpack(minimise(loss, flat_params, steps))


class _BlockedMatrix:
    """A sparse matrix split into blocks for repeated products, built from row lengths and row-major entries."""

    def __init__(
        self, row_lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
    ):
        self._count, self._blocks = len(row_lengths), []
        rows = np.flatnonzero(row_lengths)
        offsets = lengths_to_offsets(row_lengths[rows])
        for first, stop in pairwise(
            [*find_equal_runs(offsets[:-1] // BLOCK_ENTRIES)[0], len(rows)]
        ):
            entries = slice(offsets[first], offsets[stop])
            starts = offsets[first:stop] - offsets[first]
            self._blocks.append(
                (rows[first:stop], starts, columns[entries], values[entries])
            )

    def times(self, vector: np.ndarray, power: int) -> np.ndarray:
        """Return the matrix-vector product, with each matrix entry first raised to ``power``."""
        product = np.zeros(self._count, vector.dtype)
        for rows, starts, columns, values in self._blocks:
            product[rows] = np.add.reduceat(
                vector.take(columns) * values**power, starts
            )
        return product

    def products(
        self, vectors: np.ndarray, quadratic_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Multiply the matrix by each of ``vectors``, and its element-wise square by ``quadratic_weights``."""
        with ThreadPoolExecutor() as pool:
            map_fn = pool.map if len(self._blocks) > 1 else map
            *linear, quadratic = map_fn(
                self.times, [*vectors, quadratic_weights], [1] * len(vectors) + [2]
            )
        return np.stack(linear), quadratic


def _log_odds(
    term_matrix: SparseRows, bias: float, weights: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    sums = [term_matrix.times(factor) for factor in factors]
    interactions = (
        sum(total**2 for total in sums)
        - term_matrix.squared().times((factors**2).sum(axis=0))
    ) / 2
    return bias + term_matrix.times(weights) + interactions


def _select_shared_terms(
    doc_terms: pa.ChunkedArray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms found in more than one document and their absolute smoothed log odds ratios."""
    toxic_terms, all_terms = (
        np.sort(pc.list_flatten(subset))
        for subset in (doc_terms.filter(is_toxic), doc_terms)
    )
    duplicates = all_terms[1:][all_terms[1:] == all_terms[:-1]]
    starts, lengths = find_equal_runs(duplicates)
    terms, doc_freqs = duplicates[starts], lengths + 1
    toxic_doc_freqs = np.searchsorted(toxic_terms, terms, "right") - np.searchsorted(
        toxic_terms, terms
    )
    prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)

    def log_odds(n_toxic: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        return np.log((n_toxic + prior) / (n_total - n_toxic + 1 - prior))

    log_odds_ratios = log_odds(toxic_doc_freqs, doc_freqs) - log_odds(
        is_toxic.sum() - toxic_doc_freqs, len(is_toxic) - doc_freqs
    )
    return terms, np.abs(log_odds_ratios)


def _build_term_matrix(
    doc_terms: ArrowLists, counts: ArrowLists, terms: np.ndarray
) -> SparseRows:
    """Build a sparse document-term matrix of capped, log-scaled ``counts``, ignoring hashes not in ``terms``."""
    term_indices = pc.index_in(pc.list_flatten(doc_terms), pa.array(terms))
    is_known = np.asarray(term_indices.is_valid(), bool)
    row_ids = np.repeat(
        np.arange(len(doc_terms), dtype=np.int32), pc.list_value_length(doc_terms)
    )[is_known]
    values = np.minimum(
        np.log2(np.asarray(pc.list_flatten(counts))[is_known] + np.float32(1)),
        MAX_TERM_VALUE,
    )
    return SparseRows(
        len(doc_terms), row_ids, np.asarray(term_indices.drop_null(), np.int32), values
    )


def _hash_terms(folding: np.ndarray, values: pa.Array) -> list[pa.Array]:
    code_points, lengths = TextBuffer(values).code_points()
    folded_chars = folding[code_points]
    starts, ends = find_true_runs(folded_chars > 0)
    row_ids = lengths_to_group_ids(
        np.diff(np.searchsorted(starts, lengths_to_offsets(lengths)))
    )
    spans = [(row_ids, starts, ends)]
    for stem_length in STEM_LENGTHS:
        is_longer = ends - starts > stem_length
        spans.append(
            (row_ids[is_longer], starts[is_longer], starts[is_longer] + stem_length)
        )
    row_ids, starts, ends = map(np.concatenate, zip(*spans))
    row_ids, hashes, counts = count_pairs(
        row_ids, hash_spans(folded_chars, starts, ends) >> (64 - HASH_BITS)
    )
    sizes = np.bincount(row_ids, minlength=len(values))
    counts = np.minimum(counts, np.iinfo(np.int8).max)
    return [
        to_list_array(hashes.astype(np.int32), sizes),
        to_list_array(counts.astype(np.int8), sizes),
    ]
