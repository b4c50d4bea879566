"""Predefined jobs that run each operator with production settings on a full table in a data folder.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding). The classifiers exclude a fixed fold of the documents from
training and flag it as ``held_out``, so that every run can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.columns import word_count
from reelmart.llm.graph_search import find_nearest_neighbours
from reelmart.llm.jaccard_join import find_near_duplicate_groups
from reelmart.llm.language_id import LanguageModel, fit_languages, identify_languages
from reelmart.llm.licenses import scan_licenses
from reelmart.llm.line_frequency import remove_frequent_lines
from reelmart.llm.mixing import assign_cyclic_weights, plan_mix
from reelmart.llm.neighbour_graph import build_graph
from reelmart.llm.piece_codec import round_trip
from reelmart.llm.quality_crf import QualityModel, fit_quality, score_quality
from reelmart.llm.text_statistics import text_statistics
from reelmart.llm.token_counts import count_tokens
from reelmart.llm.toxicity import fit_toxicity, score_toxicity
from reelmart.llm.vocabulary import Vocabulary

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_REPEATS = 2
QUERY_ID_MODULUS = 100


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``n_tokens``, using the default model's pieces and scores as a unigram vocabulary."""
    return count_tokens(read(spark, folder, "documents"), Vocabulary.read()).select(
        "doc_id", "n_tokens"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality ``score``, with ``predicted`` set to 1 if it is at least ``MIN_QUALITY``."""
    return _select_predictions(
        score_quality(
            read(spark, folder, "documents"), train_quality_model(spark, folder)
        ),
        MIN_QUALITY,
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, with ``kept`` true unless it is short, repetitive or mostly boilerplate."""
    stats = remove_frequent_lines(text_statistics(read(spark, folder, "documents")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flag_cols = [
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
    ]
    return stats.select("doc_id", *count_cols, *flag_cols, "n_removed_lines")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id that is a multiple of ``QUERY_ID_MODULUS``."""
    embeddings = read(spark, folder, "embeddings")
    return find_nearest_neighbours(
        build_graph(embeddings),
        embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words ``taken`` from each document when sources are mixed by ``SOURCE_WEIGHTS``."""
    docs = read(spark, folder, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(
        doc_sizes,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        BUDGET_RATIO,
        MAX_REPEATS,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offsets"
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip(read(spark, folder, "documents"), Vocabulary.read()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity ``score``, with ``predicted`` set to 1 if it is at least ``MIN_TOXICITY``."""
    docs = read(spark, folder, "documents")
    return _select_predictions(
        score_toxicity(
            docs, fit_toxicity(docs, _read_training_labels(spark, folder, "toxic"))
        ),
        MIN_TOXICITY,
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching ``license``, its ``dice`` coefficient and all detected ``licenses``."""
    return scan_licenses(read(spark, folder, "documents")).select(
        "doc_id", "license", "dice", "licenses"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, confidence ``score``, language family and ``familiarity``."""
    predictions = identify_languages(
        read(spark, folder, "documents"), train_language_model(spark, folder)
    )
    held_out = _is_language_holdout().alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "lang_family", "familiarity"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by linking documents whose three-word shingles have at least 90% Jaccard similarity."""
    return find_near_duplicate_groups(
        read(spark, folder, "documents"), width=3, percent=90
    )


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def train_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Train the language classifier on the documents' ``lang`` column, excluding the holdout fold."""
    docs = read(spark, folder, "documents")
    return fit_languages(
        docs,
        docs.where(~_is_language_holdout()).select(
            "doc_id", F.col("lang").alias("label")
        ),
    )


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on the documents' quality labels, excluding the holdout fold."""
    return fit_quality(
        read(spark, folder, "documents"),
        _read_training_labels(spark, folder, "quality"),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_language_holdout() -> Column:
    return _assign_fold(3) == 1


def _is_label_holdout() -> Column:
    return _assign_fold(5) == 0


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    return (
        read(spark, folder, "labels")
        .where(~_is_label_holdout())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_label_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
