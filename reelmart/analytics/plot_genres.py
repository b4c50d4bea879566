"""Predict a film's genre from its plot using weighted word votes.

A word's lift for a genre is the genre's frequency among plots with that word minus its overall frequency.
Votes are weighted by squared lift, so one discriminative word outweighs many neutral ones, a case that
naive Bayes handles poorly on short plots. The model is stored as a table, so vocabulary size is unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.models import HOLDOUT_MODULUS
from reelmart.functions.text import (
    PLACEHOLDERS,
    clean_name,
    is_placeholder,
    split_list,
    title_key,
)
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.operators.ordering import last_per_key
from reelmart.runtime import materialize
from reelmart.schema import TableSpec
from reelmart.sources.tables import Table

GENRE_VOTES = TableSpec(
    "genre_votes", dict(word="string", genre="string", votes="bigint")
)

# Added to each word's plot count to shrink estimates for rare words towards the genre prior.
SMOOTHING_PSEUDOCOUNT = 3
# Word-genre pairs below this lift are uninformative and omitted from the model.
MIN_LIFT = 0.05
# Votes are scaled to integers so that totals don't depend on summation order.
VOTE_SCALE = 1_000_000


def get_labelled_plots(documents: DataFrame) -> DataFrame:
    """Return the latest non-placeholder plot for each title, with its ``genres`` and ``data_split``."""
    valid_docs = documents.where("title IS NOT NULL").where(~is_placeholder("plot"))
    plots = valid_docs.select(
        title_key("title").alias("title_key"), "fetched_at", "doc_no", "plot", "genre"
    )
    genres = F.array_except(
        F.transform(split_list("genre"), clean_name), F.lit(list(PLACEHOLDERS))
    )
    split_expr = f"""
        CASE WHEN coalesce(array_size(genres), 0) = 0 THEN 'unlabelled'
             WHEN doc_no % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END
    """
    latest = last_per_key(plots, ["title_key"], ["fetched_at", "doc_no"]).withColumn(
        "genres", genres
    )
    return latest.selectExpr("doc_no", "plot", "genres", f"{split_expr} AS data_split")


def train_genre_votes(plots: DataFrame) -> DataFrame:
    """Train word-genre vote weights from rows with ``plot`` and ``genres`` columns."""
    words = plots.select(_explode_words(), "genres")
    # Every plot gets an empty word and a null genre as sentinels, so one aggregation also yields marginal totals.
    pairs = words.selectExpr(
        "word", "explode(array_append(genres, string(NULL))) AS genre"
    )
    counts = materialize(pairs.groupBy("word", "genre").agg(F.expr("count(*) AS hits")))
    counts_with_totals = counts.where("genre IS NOT NULL").join(
        counts.where("genre IS NULL").selectExpr("word", "hits AS plots"), "word"
    )
    priors = materialize_for_size_estimate(
        counts_with_totals.where("word = ''").selectExpr(
            "genre", "hits / plots AS prior"
        )
    )
    lifts = lookup_join(counts_with_totals, priors, "genre").selectExpr(
        "word",
        "genre",
        f"(hits - plots * prior) / (plots + {SMOOTHING_PSEUDOCOUNT}) AS lift",
    )
    votes = lifts.where(F.col("lift") >= MIN_LIFT).selectExpr(
        "word", "genre", f"bigint({VOTE_SCALE} * lift * lift) AS votes"
    )
    # Give the empty word one vote so plots with no discriminative words fall back to the most common genre.
    return votes.union(
        priors.orderBy(F.desc("prior"), "genre").limit(1).selectExpr("''", "genre", "1")
    )


def score_genre(documents: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` to rows with a unique ``doc_no`` and a ``plot``; null if the model is empty."""
    word_votes = lookup_join(
        documents.select("doc_no", _explode_words()), votes, "word"
    )
    totals = word_votes.groupBy("doc_no", "genre").agg(F.expr("sum(votes) AS votes"))
    predictions = totals.groupBy("doc_no").agg(
        F.expr("min(struct(-votes, genre)).genre AS predicted_genre")
    )
    return documents.join(predictions, "doc_no", "left")


def predict_genre(documents: DataFrame, model_table: Table) -> DataFrame:
    """Fit on the training split, save the model to ``model_table``, and predict a genre for every plot."""
    plots = materialize(get_labelled_plots(documents))
    votes = model_table.replace(train_genre_votes(plots.where("data_split = 'train'")))
    return score_genre(plots, votes).select("doc_no", "data_split", "predicted_genre")


def _explode_words() -> Column:
    tokens = F.regexp_extract_all(F.lower("plot"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.explode(F.array_union(tokens, F.lit([""]))).alias("word")
