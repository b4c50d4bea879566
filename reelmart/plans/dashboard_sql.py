"""DuckDB reference queries for the dashboard jobs, joining all fact rows without pre-aggregation."""

from reelmart.plans.common_sql import DATED_FACTS, GENRE_LINKS

_FACT_GENRE_PAIRS = f"(FROM {DATED_FACTS} JOIN stored_films USING (movie_id) JOIN {GENRE_LINKS} USING (movie_id))"
_DISTINCT_FACTS = (
    "(SELECT DISTINCT revenue_id, title, revenue FROM "
    + _FACT_GENRE_PAIRS
    + " WHERE {})"
)


def _top_ten_sql(group_col: str, source: str) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY sum(revenue) DESC, {group_col}))::INT AS rank_no,
               {group_col}, sum(revenue)::BIGINT AS total_revenue
        FROM {source} GROUP BY {group_col} QUALIFY rank_no <= 10"""


TOP_MOVIES = _top_ten_sql("title", _FACT_GENRE_PAIRS)
TOP_MOVIES_FILTERED = _top_ten_sql(
    "title", _DISTINCT_FACTS.format("genre_name = 'Drama' AND revenue_year = 2016")
)
TOP_MOVIES_COUNTED_ONCE = _top_ten_sql("title", _DISTINCT_FACTS.format("true"))
TOP_GENRES = _top_ten_sql("genre_name", _FACT_GENRE_PAIRS)
TOP_GENRES_FILTERED = _top_ten_sql(
    "genre_name", f"{_FACT_GENRE_PAIRS} WHERE revenue_year = 2017"
)

FILTER_OPTIONS = """
    SELECT 'genre' AS filter_name, (row_number() OVER (ORDER BY genre_name))::INT AS sort_no, genre_name AS option_text
    FROM (SELECT DISTINCT genre_name FROM stored_genres)
    UNION ALL SELECT 'year', (y - 1999)::INT, y::VARCHAR FROM generate_series(2000, 2030) AS years(y)
    UNION ALL VALUES ('genre', 0, 'All'), ('year', 0, 'All')"""

RANKINGS_FOR_ALL_FILTERS = f"""
    WITH pairs AS (FROM {_FACT_GENRE_PAIRS}),
    by_genre AS (SELECT 'All' AS genre_filter, * FROM pairs
                 UNION ALL SELECT genre_name, * FROM pairs WHERE genre_name != 'All'),
    by_year AS (SELECT 'All' AS year_filter, * FROM by_genre UNION ALL SELECT revenue_year::VARCHAR, * FROM by_genre),
    labelled AS (SELECT 'movies' AS ranking, title AS label, * FROM by_year
                 UNION ALL SELECT 'genres', genre_name, * FROM by_year)
    SELECT ranking, genre_filter, year_filter,
           (row_number() OVER (PARTITION BY ranking, genre_filter, year_filter
                               ORDER BY sum(revenue) DESC, label))::INT AS rank_no,
           label, sum(revenue)::BIGINT AS total_revenue
    FROM labelled GROUP BY ranking, genre_filter, year_filter, label QUALIFY rank_no <= 10"""

WAREHOUSE_SQL_QUERY = f"""
    SELECT distributor_name, revenue_year, sum(revenue)::BIGINT AS total_revenue,
           count(*) AS facts, count(DISTINCT movie_id) AS films
    FROM {_FACT_GENRE_PAIRS} JOIN stored_distributors USING (distribution_id)
    WHERE genre_name = 'Children''s' AND revenue_year >= 2014 GROUP BY ALL"""
