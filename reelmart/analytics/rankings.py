"""Dashboard queries: top titles and genres filtered by genre and year, and the filter options.

Facts are pre-aggregated by film before joining to dimension or bridge tables. The fact table is scanned once,
only partial sums are shuffled, and the bridge join fans out film totals instead of fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ordering import add_group_row_numbers, top_n
from reelmart.star import StarSchema

# The filter option that disables filtering.
ALL = "All"
RANKING_LENGTH = 10


def filter_facts_by_year(star: StarSchema, year: int | str) -> DataFrame:
    """Return the fact rows for ``year``, or every row if it is ``ALL``."""
    return star.facts if year == ALL else star.facts_of_year(int(year))


def film_totals(star: StarSchema, year: int | str = ALL) -> DataFrame:
    """Sum ``revenue`` by ``movie_id`` over the dates in the calendar, for one year or all years."""
    return (
        star.dated(filter_facts_by_year(star, year))
        .groupBy("movie_id")
        .agg(F.expr("sum(revenue) AS revenue"))
    )


def aggregate_revenue_by_film_year(star: StarSchema, facts: DataFrame) -> DataFrame:
    """Sum ``revenue`` by ``movie_id`` and ``revenue_year``."""
    return (
        star.dated(facts)
        .groupBy("movie_id", "revenue_year")
        .agg(F.expr("sum(revenue) AS revenue"))
    )


def aggregate_revenue_by_genre_year(star: StarSchema, facts: DataFrame) -> DataFrame:
    """Sum ``revenue`` of stored films by ``genre_name`` and ``revenue_year``, crediting each genre in full."""
    totals = aggregate_revenue_by_film_year(star, facts).join(star.films, "movie_id")
    by_genre = totals.join(star.genre_links(), "movie_id").groupBy(
        "genre_name", "revenue_year"
    )
    return by_genre.agg(F.expr("sum(revenue) AS revenue"))


def top_movies(
    star: StarSchema,
    genre: str = ALL,
    year: int | str = ALL,
    n: int = RANKING_LENGTH,
    count_once: bool = False,
) -> DataFrame:
    """Return the top ``n`` titles by revenue, merging films that share a title and excluding films with no genre.

    By default a film's revenue is counted once per genre that matches the filter, so three genres
    triple it. Set ``count_once`` to get the actual revenue without this fan-out.
    """
    links = star.genre_links(None if genre == ALL else genre)
    totals = film_totals(star, year).join(
        links.select("movie_id").distinct() if count_once else links, "movie_id"
    )
    return _rank_by_revenue(totals.join(star.films, "movie_id"), "title", n)


def top_genres(
    star: StarSchema, genre: str = ALL, year: int | str = ALL, n: int = RANKING_LENGTH
) -> DataFrame:
    """Return the top ``n`` genres by revenue. A film's full revenue counts towards each of its genres."""
    totals = film_totals(star, year).join(star.films, "movie_id")
    return _rank_by_revenue(
        totals.join(star.genre_links(None if genre == ALL else genre), "movie_id"),
        "genre_name",
        n,
    )


def _rank_by_revenue(
    df: DataFrame, label: str, n: int, group_keys: tuple[str, ...] = ()
) -> DataFrame:
    totals = df.groupBy(*group_keys, label).agg(F.expr("sum(revenue) AS total_revenue"))
    return top_n(totals, [F.desc("total_revenue"), label], n, group_keys).select(
        *group_keys, "rank_no", label, "total_revenue"
    )


def build_all_rankings(star: StarSchema, n: int = RANKING_LENGTH) -> DataFrame:
    """Build the movie and genre rankings for every filter combination in one scan of the fact table."""
    film_genre_revenue = (
        aggregate_revenue_by_film_year(star, star.facts)
        .join(star.films, "movie_id")
        .join(star.genre_links(), "movie_id")
    )
    exploded = (
        film_genre_revenue.selectExpr(
            "*", f"explode(array_distinct(array('{ALL}', genre_name))) AS genre_filter"
        )
        .selectExpr(
            "*", f"explode(array('{ALL}', string(revenue_year))) AS year_filter"
        )
        .selectExpr(
            "*", "stack(2, 'movies', title, 'genres', genre_name) AS (ranking, label)"
        )
    )
    return _rank_by_revenue(
        exploded, "label", n, ("ranking", "genre_filter", "year_filter")
    )


def get_filter_options(star: StarSchema) -> DataFrame:
    """Return the genre and year filter options with their display order; All comes first at ``sort_no`` 0."""
    genres = star.genres.selectExpr(
        "'genre' AS filter_name", "0 AS year", "genre_name AS option_text"
    )
    years = star.calendar.selectExpr("'year'", "year", "string(year)")
    options = add_group_row_numbers(
        genres.union(years).distinct(),
        ["filter_name"],
        ["year", "option_text"],
        "sort_no",
    )
    default_options = star.spark.range(1).selectExpr(
        "explode(array('genre', 'year'))", "0", f"'{ALL}'"
    )
    return options.selectExpr(
        "filter_name", "int(sort_no) AS sort_no", "option_text"
    ).union(default_options)
