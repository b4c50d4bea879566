"""Hierarchical language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed character n-grams. One-vs-rest SVMs select
the family, then one-vs-one SVMs vote on the language within it. Each pairwise SVM is trained on only two
languages, so its weights focus on the features that distinguish closely related languages.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm.arrays import (
    TextBuffer,
    count_pairs,
    flatten_list_array,
    build_case_folding_table,
    lengths_to_offsets,
    lengths_to_group_ids,
    to_list_array,
)
from reelmart.llm.columns import sanitize_utf8_text, with_arrow_columns
from reelmart.llm.training import SampleSize, SparseRows, sample_features, sigmoid

UNDETERMINED = "und"
TRAINING_SAMPLE_SIZE = SampleSize(documents=4_000, text_bytes=16 << 20)
HASH_BITS = 16
MAX_NGRAM_LENGTH = 3
# Sigmoid slope for converting an SVM margin to a confidence score: a margin of 1 maps to 0.95.
MARGIN_SLOPE = 3.0
# An n-gram is common in a family if it occurs in at least this fraction of the examples of any of its languages.
MIN_NGRAM_DOC_FREQUENCY = 0.01

# ISO 639-1 codes by language family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Romance": "ca es fr gl it la oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
    "Uralic": "et fi hu",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}


@dataclass(frozen=True)
class FamilyClassifier:
    """SVM weights for one language family.

    ``machine`` holds the one-vs-rest weights, with the family as the positive class. ``duels[a, b]`` holds the
    one-vs-one weights for ``languages[a]`` (positive) against ``languages[b]``. ``usual`` is a mask of the
    n-grams that are common in the family's languages.
    """

    name: str
    languages: tuple[str, ...]
    machine: np.ndarray
    duels: dict[tuple[int, int], np.ndarray]
    usual: np.ndarray

    def vote(self, ngrams: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted language and its minimum margin. Ties go to the highest minimum margin."""
        votes = np.zeros((len(self.languages), ngrams.count))
        min_margins = np.full(votes.shape, np.inf)
        for pair, weights in self.duels.items():
            margin = ngrams.times(weights)
            for language, signed_margin in zip(pair, (margin, -margin)):
                votes[language] += signed_margin > 0
                min_margins[language] = np.minimum(min_margins[language], signed_margin)
        candidate_margins = np.where(votes == votes.max(axis=0), min_margins, -np.inf)
        return np.array(self.languages, object)[
            candidate_margins.argmax(axis=0)
        ], candidate_margins.max(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    folding: np.ndarray
    families: tuple[FamilyClassifier, ...]

    def __call__(self, values: pa.Array) -> list[np.ndarray | pa.Array]:
        languages = np.full(len(values), UNDETERMINED, object)
        family_names = np.full(len(values), None)
        scores = np.zeros(len(values))
        familiarity = np.zeros(len(values))
        if self.families:
            ngrams = _extract_ngram_features(self.folding, values)
            has_letter = np.array(
                [any(map(str.isalpha, text or "")) for text in values.to_pylist()]
            )
            family_margins = np.stack(
                [ngrams.times(family.machine) for family in self.families]
            )
            for index, family in enumerate(self.families):
                in_family = has_letter & (family_margins.argmax(axis=0) == index)
                family_ngrams = ngrams.where(in_family)
                languages[in_family], language_margins = family.vote(family_ngrams)
                scores[in_family] = sigmoid(
                    MARGIN_SLOPE * family_margins[index, in_family]
                ) * sigmoid(MARGIN_SLOPE * language_margins)
                family_names[in_family], familiarity[in_family] = (
                    family.name,
                    family_ngrams.squared().times(family.usual),
                )
        return [
            pa.array(languages, pa.string()),
            scores,
            pa.array(family_names, pa.string()),
            np.minimum(familiarity, 1),
        ]


def fit_languages(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleSize = TRAINING_SAMPLE_SIZE,
    family_of: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    cost: float = 10.0,
) -> LanguageModel:
    """Fit all SVMs to ``labels`` (``doc_id``, ``label``), using a sample balanced across languages.

    A label such as ``pt-BR`` inherits the family of ``pt``, and an unlisted language forms its own family.
    ``cost`` is the SVM penalty for margin violations (C). Provide about 500 documents per language.
    """
    folding = build_case_folding_table()
    schema_ddl = "ngrams array<int>, weights array<float>"
    table = sample_features(
        docs,
        labels,
        sample,
        partial(_extract_ngram_lists, folding),
        schema_ddl,
        balanced=True,
    )
    (ngrams, lengths), (weights, _) = flatten_list_array(
        table["ngrams"]
    ), flatten_list_array(table["weights"])
    split_offsets = lengths_to_offsets(lengths)[1:-1]
    examples = {}
    for language, *example in zip(
        table["label"].to_pylist(),
        np.split(ngrams, split_offsets),
        np.split(weights, split_offsets),
    ):
        if len(example[0]):
            examples.setdefault(language, []).append(example)

    languages_by_family = {}
    for language in sorted(examples):
        base_code = re.split("[-_]", language)[0].lower()
        languages_by_family.setdefault(
            family_of.get(language, family_of.get(base_code, base_code)), []
        ).append(language)

    def fit_family(name: str, languages: list[str]) -> FamilyClassifier:
        positives = [
            example for language in languages for example in examples[language]
        ]
        negatives = [
            example
            for language in sorted(examples.keys() - languages)
            for example in examples[language]
        ]
        pairwise_svms = {
            (a, b): _train_svm(examples[languages[a]], examples[languages[b]], cost)
            for a, b in combinations(range(len(languages)), 2)
        }
        common_ngrams = np.any(
            [_find_common_ngrams(examples[language]) for language in languages], axis=0
        )
        return FamilyClassifier(
            name,
            tuple(languages),
            _train_svm(positives, negatives, cost),
            pairwise_svms,
            common_ngrams,
        )

    return LanguageModel(
        folding,
        tuple(fit_family(*family) for family in sorted(languages_by_family.items())),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add document-level ``lang_pred`` and ``lang_family`` predictions, and a combined ``score`` from 0 to 1.

    The SVMs always predict one of the training languages, so ``familiarity`` is added too: the fraction of the
    text's n-grams that are common in the predicted family. It is low for an unseen script.

    Texts that are null or have no letters, and all texts if the model had no training examples, get ``und``, a
    null family and 0 for both metrics. Exact ties go to the name that sorts first. Each row is classified
    independently, without a shuffle.
    """
    schema_ddl = (
        "lang_pred string, score double, lang_family string, familiarity double"
    )
    return with_arrow_columns(docs, sanitize_utf8_text(), model, schema_ddl)


def _find_common_ngrams(examples: list) -> np.ndarray:
    doc_counts = np.bincount(
        np.concatenate([ngrams for ngrams, _ in examples]), minlength=1 << HASH_BITS
    )
    return doc_counts >= MIN_NGRAM_DOC_FREQUENCY * len(examples)


def _train_svm(
    positives: list, negatives: list, cost: float, epochs: int = 30
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss, using dual coordinate descent (Hsieh et al., 2008)."""
    examples = [(1, *example) for example in positives] + [
        (-1, *example) for example in negatives
    ]
    weights = np.zeros(1 << HASH_BITS)
    duals = np.zeros(len(examples))
    diagonal_term = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for index in rng.permutation(len(examples)):
            sign, columns, values = examples[index]
            gradient = (
                sign * (weights[columns] @ values) - 1 + diagonal_term * duals[index]
            )
            if step := max(-gradient / (1 + diagonal_term), -duals[index]):
                duals[index] += step
                weights[columns] += sign * step * values
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return weights.astype(np.float32)


def _extract_ngram_features(folding: np.ndarray, values: pa.Array) -> SparseRows:
    """Return unit-norm feature vectors holding the square root of each n-gram's relative frequency.

    Each run of non-letter characters is collapsed into a single separator.
    """
    code_points, lengths = TextBuffer(values).code_points()
    letters = folding[code_points]
    keep_mask = (letters > 0) | (np.roll(letters, 1) > 0)
    letters = letters[keep_mask]
    doc_indices = lengths_to_group_ids(lengths)[keep_mask]
    is_doc_start = np.diff(doc_indices, prepend=-1) > 0

    def extend_hashes(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        return ((hashes ^ (hashes >> 15)) + chars + 1) * np.uint32(0x9E3779B1)

    separator_hash = extend_hashes(np.zeros(1, np.uint32), np.zeros(1, np.uint32))
    hashes_by_length = [extend_hashes(np.zeros_like(letters), letters)]
    while len(hashes_by_length) < MAX_NGRAM_LENGTH:
        hashes_by_length.append(
            extend_hashes(
                np.where(
                    is_doc_start, separator_hash, np.roll(hashes_by_length[-1], 1)
                ),
                letters,
            )
        )
    rows, columns, counts = count_pairs(
        doc_indices, np.stack(hashes_by_length) >> (32 - HASH_BITS)
    )
    return SparseRows(
        len(values), rows, columns, np.sqrt(counts / np.bincount(rows, counts)[rows])
    )


def _extract_ngram_lists(folding: np.ndarray, values: pa.Array) -> list[pa.Array]:
    ngrams = _extract_ngram_features(folding, values)
    lengths = ngrams.lengths()
    return [
        to_list_array(ngrams.columns.astype(np.int32), lengths),
        to_list_array(ngrams.values.astype(np.float32), lengths),
    ]
