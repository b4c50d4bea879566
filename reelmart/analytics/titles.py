"""Diagnostics for ambiguous and unmatched titles, as title is the only join key between reports and films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import title_key
from reelmart.loads.dimensions import extract_film_rows
from reelmart.model import FILM_ATTRIBUTES
from reelmart.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    anti_join_aggregated,
)
from reelmart.operators.ordering import add_row_numbers
from reelmart.operators.similarity import find_nearest_texts
from reelmart.runtime import materialize


def find_ambiguous_titles(
    reports: DataFrame, documents: DataFrame, films: DataFrame
) -> DataFrame:
    """Find titles shared by multiple film rows, with totals for the reports that a join on title would fan out."""
    film_rows = (
        films.select(*FILM_ATTRIBUTES).union(extract_film_rows(documents)).distinct()
    )
    ambiguous = materialize_for_size_estimate(
        film_rows.groupBy("title")
        .agg(
            F.expr("count(*) AS film_rows"),
            F.expr("count(DISTINCT release_year) AS release_years"),
        )
        .where("film_rows > 1")
    )
    affected = lookup_join(
        reports.select("title", "row_no", "revenue"), ambiguous, "title", "left_semi"
    ).distinct()
    totals = affected.groupBy("title").agg(
        F.expr("count(*) AS reports"), F.expr("sum(revenue) AS reported_revenue")
    )
    return ambiguous.join(totals, "title", "left").fillna(
        0, ["reports", "reported_revenue"]
    )


def get_known_title_keys(documents: DataFrame, films: DataFrame) -> DataFrame:
    titles = (
        documents.select("title")
        .union(films.select("title"))
        .where("title IS NOT NULL")
    )
    return titles.select(title_key("title").alias("title_key")).distinct()


def find_unmatched_titles(reports: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return each distinct reported ``title`` whose ``title_key`` is not in ``known_keys``."""
    titles = reports.where("title IS NOT NULL").select("title").distinct()
    return anti_join_aggregated(
        titles.withColumn("title_key", title_key("title")), known_keys, "title_key"
    )


def enrichment_backlog(
    reports: DataFrame, documents: DataFrame, films: DataFrame
) -> DataFrame:
    """Rank reported titles that have no film metadata yet by their total revenue."""
    unmatched = materialize_for_size_estimate(
        find_unmatched_titles(reports, get_known_title_keys(documents, films))
    )
    unmatched_reports = lookup_join(
        reports.select("title", "row_no", "revenue"), unmatched, "title"
    ).distinct()
    backlog = unmatched_reports.groupBy("title_key").agg(
        F.expr("min_by(title, row_no) AS ask_title"),
        F.expr("count(*) AS reports"),
        F.expr("coalesce(sum(revenue), 0) AS waiting_revenue"),
    )
    return add_row_numbers(
        backlog, [F.desc("waiting_revenue"), "title_key"], "priority_no"
    )


def suggest_matches(
    reports: DataFrame, documents: DataFrame, films: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unmatched title key to the closest known key by edit distance."""
    known_keys = materialize(get_known_title_keys(documents, films))
    # Use a sort-merge join: broadcasting the keys would take over ten times their size on disk.
    unmatched_keys = (
        find_unmatched_titles(reports, known_keys.hint("merge"))
        .select("title_key")
        .distinct()
    )
    return find_nearest_texts(
        unmatched_keys.toDF("text"), known_keys.toDF("text"), max_edits
    ).toDF("title_key", "suggested_key", "distance")
