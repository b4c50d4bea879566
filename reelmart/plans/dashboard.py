"""Dashboard queries over the stored star schema. Pass ``"All"`` to disable a filter."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import rankings
from reelmart.analytics.rankings import ALL
from reelmart.loads import marts
from reelmart.sources.snapshot import Snapshot
from reelmart.warehouse import Warehouse

DISTRIBUTOR_YEARS_IN_GENRE = """
    WITH film_totals AS (
        SELECT movie_id, distribution_id, year AS revenue_year, sum(revenue) AS revenue, count(*) AS facts
        FROM fact_revenue JOIN dim_date USING (date_id)
        WHERE date_id > :first_year * 10000
        GROUP BY ALL
    )
    SELECT distributor_name, revenue_year,
           sum(revenue) AS total_revenue, sum(facts) AS facts, count(DISTINCT movie_id) AS films
    FROM film_totals
    JOIN dim_movies USING (movie_id)
    JOIN (bridge_movie_genre JOIN dim_genre USING (genre_id)) USING (movie_id)
    JOIN dim_distribution USING (distribution_id)
    WHERE genre_name = :genre
    GROUP BY ALL
"""


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by revenue, counting each fact row once per genre of its film.

    This is the dashboard's default view. Films with the same title are aggregated together, and films
    without a genre are excluded.
    """
    return rankings.top_movies(Snapshot(spark, data_dir))


def top_movies_filtered(
    spark: SparkSession, data_dir: str, genre: str = "Drama", year: int | str = 2016
) -> DataFrame:
    """Return the top ten titles by revenue for the given genre and year.

    ``year`` is the revenue year, not the film's release year.
    """
    return rankings.top_movies(
        Snapshot(spark, data_dir), genre, year, count_once=genre != ALL
    )


def top_movies_counted_once(
    spark: SparkSession, data_dir: str, genre: str = ALL, year: int | str = ALL
) -> DataFrame:
    """Return the top ten titles by revenue, without double counting films that have multiple genres.

    Use this to compare titles: ``top_movies`` favours films with many genres.
    """
    return rankings.top_movies(Snapshot(spark, data_dir), genre, year, count_once=True)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by revenue.

    A film's full revenue is attributed to each of its genres, so summing the totals overstates actual revenue.
    """
    return rankings.top_genres(Snapshot(spark, data_dir))


def top_genres_filtered(
    spark: SparkSession, data_dir: str, genre: str = ALL, year: int | str = 2017
) -> DataFrame:
    """Return the top ten genres by revenue for the given year."""
    return rankings.top_genres(Snapshot(spark, data_dir), genre, year)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the genre and year filters.

    Each list starts with "All" at ``sort_no`` 0. Every stored genre and calendar year is included, even
    if it has no revenue.
    """
    return rankings.get_filter_options(Snapshot(spark, data_dir))


def rankings_for_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and write the dashboard's movie and genre rankings for every filter combination.

    Scans the fact table once instead of on every request. Combinations without revenue have no rows.
    """
    snapshot = Snapshot(spark, data_dir)
    return marts.publish_rankings(
        Warehouse.scratch(spark).table(marts.DASHBOARD_RANKINGS), snapshot
    )


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ad hoc SQL on the star schema; defaults to children's film totals per distributor and year.

    Named parameters are bound rather than interpolated, so user-supplied values are safe.
    """
    if statement is None:
        statement = DISTRIBUTOR_YEARS_IN_GENRE
        parameters = {"genre": "Children's", "first_year": 2014, **(parameters or {})}
    return Snapshot(spark, data_dir).sql(statement, parameters)
