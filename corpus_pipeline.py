"""Five-stage pipeline from raw documents to a tokenised training mix. Each stage is materialized as a Parquet table.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.columns import word_count
from reelmart.llm.jaccard_join import drop_near_duplicates
from reelmart.llm.language_id import UNDETERMINED, identify_languages
from reelmart.llm.mixing import assign_cyclic_weights, mix_documents
from reelmart.llm.piece_codec import encode
from reelmart.llm.quality_crf import score_quality
from reelmart.llm.vocabulary import Vocabulary
from reelmart.runtime import materialize_and_clean_up

MIN_LANGUAGE_SCORE = 0.25
MIN_LANGUAGE_FAMILIARITY = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, a script unseen in the training data, or no matching language family."""
    predictions = identify_languages(
        _pack_documents(docs), queries.train_language_model(spark, sf_dir)
    )
    meets_thresholds = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("familiarity") >= MIN_LANGUAGE_FAMILIARITY
    )
    return _filter_and_unpack(
        predictions, (F.col("lang_pred") != UNDETERMINED) & meets_thresholds
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with mostly low-quality lines, using a model trained on the labels in ``sf_dir``."""
    scored = score_quality(
        _pack_documents(docs), queries.train_quality_model(spark, sf_dir)
    )
    return _filter_and_unpack(scored, F.col("score") >= queries.MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. A document may be omitted or appear twice with the same id."""
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_documents(
        docs, word_count("text"), weights, queries.BUDGET_RATIO, queries.MAX_REPEATS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ``ids``."""
    encoded = encode(docs, Vocabulary.read())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``. Their tables are written under ``spark.checkpoint.dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``text``, so operators cannot overwrite the original columns."""
    return docs.select(F.struct("*").alias("document"), "text")


def _filter_and_unpack(scored: DataFrame, condition: Column) -> DataFrame:
    return scored.where(condition).select("document.*")
