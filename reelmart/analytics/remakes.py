"""Match revenue reports to the correct film when several films share a title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.values import parse_written_day
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.operators.reshape import union_all
from reelmart.runtime import materialize


def resolve_remakes(reports: DataFrame, films: DataFrame) -> DataFrame:
    """Resolve each dated report with an ambiguous title to a ``movie_id``, recording the match rule in ``basis``.

    Use the latest film ``released`` on or before the report date, falling back to the next release (``preview``)
    or, if all films are ``undated``, the latest row. Ties go to the highest id. ``reassigned`` flags reports that
    the title lookup, which always picks the highest id, assigns to a different film.

    The as-of join runs on distinct dates, so window partitions stay small even for the most-reported title.
    """
    titles = films.groupBy("title").agg(
        F.expr("max(movie_id) AS newest_id"), F.expr("count(*) AS films")
    )
    shared_titles = materialize_for_size_estimate(
        titles.where("films > 1").drop("films")
    )
    dated = reports.where("report_date IS NOT NULL").selectExpr(
        "row_no", "title", "report_date AS day", "revenue"
    )
    ambiguous = materialize(lookup_join(dated, shared_titles, "title").distinct())

    releases = films.select(
        "title", parse_written_day("released").alias("day"), "movie_id"
    ).dropna()
    title_dates = union_all(
        [
            lookup_join(releases, shared_titles, "title", "left_semi"),
            ambiguous.select("title", "day"),
        ]
    )
    timeline = title_dates.groupBy("title", "day").agg(
        F.max("movie_id").alias("movie_id")
    )
    release = F.expr("IF(movie_id IS NULL, NULL, struct(day AS released_on, movie_id))")
    title_window = Window.partitionBy("title")
    film = F.coalesce(
        F.max(release).over(title_window.orderBy("day")),
        F.min(release).over(title_window),
    )

    return lookup_join(
        ambiguous,
        materialize_for_size_estimate(
            timeline.select("title", "day", film.alias("film"))
        ),
        ["title", "day"],
    ).selectExpr(
        "row_no",
        "coalesce(film.movie_id, newest_id) AS movie_id",
        "IF(film IS NULL, 'undated', IF(film.released_on <= day, 'released', 'preview')) AS basis",
        "film.released_on",
        "coalesce(film.movie_id != newest_id, false) AS reassigned",
        "revenue",
    )
