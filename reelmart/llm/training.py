"""Shared training utilities for the classifiers: bounded sampling, a sparse matrix and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.columns import (
    ArrowBatchFunction,
    sanitize_utf8_text,
    with_arrow_columns,
)
from reelmart.runtime import materialize, short_lived_scratch


class SampleSize(NamedTuple):
    """Upper limits on the document count and total text bytes of a training sample."""

    documents: int
    text_bytes: int


def sample_features(
    docs: DataFrame,
    labels: DataFrame,
    size: SampleSize,
    feature_fn: ArrowBatchFunction,
    feature_schema: str,
    balanced: bool = False,
) -> pa.Table:
    """Collect the ``label`` and features for a reproducible random sample of labelled, untruncated documents.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null id, label or text are excluded, a document
    with several labels gets the highest, and identical texts with the same label are deduplicated. A ``balanced``
    sample draws about equally from each class, so that rare classes are represented.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    candidates = doc_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("turn", F.xxhash64("doc_id"))
    if balanced:
        # Sort by each row's expected rank within its class, which avoids a window function over a large class.
        label_counts = (
            candidates.groupBy("label")
            .count()
            .orderBy(F.desc("count"), "label")
            .limit(size.documents)
        )
        expected_rank = (F.col("turn") / 2.0**64 + 0.5) * F.col("count")
        candidates = (
            candidates.join(F.broadcast(label_counts), "label")
            .withColumn("turn", expected_rank)
            .drop("count")
        )
    candidates = candidates.orderBy("turn", "label").limit(size.documents)

    with short_lived_scratch():
        texts = docs.select("doc_id", sanitize_utf8_text().alias("text")).dropna()
        sample = materialize(
            texts.join(F.broadcast(candidates), "doc_id").withColumn(
                "digest", F.md5("text")
            )
        )
        selected_keys = _limit_to_byte_budget(sample, size.text_bytes)
        sample = sample.join(
            F.broadcast(selected_keys), selected_keys.columns
        ).dropDuplicates(selected_keys.columns)
        table = (
            with_arrow_columns(sample, F.col("text"), feature_fn, feature_schema)
            .drop("text")
            .toArrow()
        )
    return table.sort_by([(name, "ascending") for name in ("turn", "label", "digest")])


def _limit_to_byte_budget(sample: DataFrame, max_bytes: int) -> DataFrame:
    deduplicated = sample.groupBy("digest", "label").agg(
        F.min("turn").alias("turn"), F.max(F.octet_length("text")).alias("bytes")
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("turn", "label", "digest"))
    eligible = deduplicated.where(F.col("bytes") <= max_bytes).withColumn(
        "so_far", cumulative_bytes
    )
    return eligible.where(F.col("so_far") <= max_bytes).select(
        "digest", "label", "turn"
    )


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``count`` rows and entries sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.count)

    def where(self, row_mask: np.ndarray) -> SparseRows:
        """Return the rows selected by ``row_mask``, reindexed from 0."""
        entry_mask = row_mask[self.rows]
        new_row_ids = np.cumsum(row_mask) - 1
        return SparseRows(
            int(row_mask.sum()),
            new_row_ids[self.rows[entry_mask]],
            self.columns[entry_mask],
            self.values[entry_mask],
        )

    def squared(self) -> SparseRows:
        return self._replace(values=self.values**2)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.count
        ).astype(float, copy=False)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], n_columns
        ).astype(float, copy=False)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``loss`` using L-BFGS with a backtracking line search. ``loss`` returns its value and gradient."""
    params, (value, gradient) = initial_params, loss(initial_params)
    history = deque(maxlen=10)
    for _ in range(steps):
        if np.abs(gradient).max(initial=0) < 1e-6:
            break
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = loss(params + step_size * direction)
            if new_value <= value + 1e-4 * step_size * _dot(gradient, direction):
                break
        else:
            break
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if _dot(param_delta, grad_delta) > 1e-12:
            history.append((param_delta, grad_delta))
        params = params + param_delta
        value = new_value
        gradient = new_gradient
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / np.sqrt(_dot(vector, vector))
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append(_dot(param_delta, vector) / _dot(param_delta, grad_delta))
        vector = vector - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    vector = vector * _dot(param_delta, grad_delta) / _dot(grad_delta, grad_delta)
    for param_delta, grad_delta in history:
        vector = (
            vector
            + (alphas.pop() - _dot(grad_delta, vector) / _dot(param_delta, grad_delta))
            * param_delta
        )
    return vector


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose thread synchronisation dominates the runtime on a busy machine."""
    return (a * b).sum()
