"""DuckDB SQL reference queries for the expected results of the load jobs."""

from reelmart.plans.common_sql import (
    CALENDAR,
    DATE_ID,
    IN_CALENDAR,
    NEW_MEMBERS,
    LIST_ITEMS,
    REPORTS,
    trim_sql,
    films_after_load_sql,
    title_key_sql,
)
from reelmart.plans.quality_sql import FACT_REJECTS
from reelmart.plans.staging_sql import CSV_LINES, STAGE_FILM_DOCUMENTS

_IS_VALID_REPORT = f"id IS NOT NULL AND revenue IS NOT NULL AND distributor IS NOT NULL AND {IN_CALENDAR}"
_NOT_STORED = "id NOT IN (SELECT revenue_id FROM stored_revenue)"
_LIST_NAMES = "unnest(['genre', 'director', 'writer', 'actor']) AS lists(name)"

_BRIDGE_PAIRS = f"""
    pairs AS (
        SELECT DISTINCT movie_id, m.list_name, member_id, m.member_name
        FROM pieces p
        JOIN films f ON {title_key_sql("f.title")} = {title_key_sql("p.title")}
        JOIN members m ON m.list_name = p.list_name AND {trim_sql("m.member_name")} = {trim_sql("p.member_name")})"""

_NEW_BRIDGE_PAIRS = f"""
    {films_after_load_sql()}, {NEW_MEMBERS}, members AS (FROM stored_members UNION ALL FROM new_members), {_BRIDGE_PAIRS},
    stored_pairs AS (
        SELECT movie_id, 'genre' AS list_name, genre_id AS member_id FROM stored_film_genres
        UNION ALL SELECT movie_id, credit_role, person_id FROM stored_credits WHERE credit_role != 'genre'),
    new_pairs AS (FROM pairs ANTI JOIN stored_pairs USING (movie_id, list_name, member_id))"""


def _facts_sql(
    match: str = "r.title = f.title", condition: str = _NOT_STORED, extra: str = ""
) -> str:
    return f"""
        SELECT id AS revenue_id, movie_id, {DATE_ID} AS date_id, distributor AS distributor_name, revenue, theaters
               {extra}
        FROM revenue_reports r JOIN films f ON {match} WHERE {_IS_VALID_REPORT} AND {condition}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no, movie_id DESC) = 1"""


BUILD_WAREHOUSE = f"""
    WITH {CSV_LINES}, reports AS (FROM csv_lines WHERE reason IS NULL),
    documents AS (SELECT response_id AS doc_no, * FROM ({STAGE_FILM_DOCUMENTS})), {LIST_ITEMS},
    films AS MATERIALIZED (
        SELECT row_number() OVER () AS movie_id, * FROM (
            SELECT DISTINCT replace(title, '.', '') AS title, year, rated, released, runtime
            FROM documents WHERE title IS NOT NULL)),
    members AS (SELECT DISTINCT list_name, member_name AS member_id, member_name FROM pieces), {_BRIDGE_PAIRS}
    SELECT 'stg_revenues' AS table_name, count(*) AS row_count FROM reports
    UNION ALL SELECT 'stg_movies', count(*) FROM documents
    UNION ALL SELECT 'dim_date', count(*) FROM {CALENDAR}
    UNION ALL SELECT 'dim_distribution', count(DISTINCT distributor) FROM reports
    UNION ALL SELECT 'dim_movies', count(*) FROM films
    UNION ALL SELECT 'dim_' || name, (SELECT count(*) FROM members WHERE list_name = name) FROM {_LIST_NAMES}
    UNION ALL SELECT 'bridge_movie_' || name, (SELECT count(*) FROM pairs WHERE list_name = name) FROM {_LIST_NAMES}
    UNION ALL SELECT 'fact_revenue', count(DISTINCT id) FROM reports
              WHERE {_IS_VALID_REPORT} AND title IN (SELECT title FROM films)"""

FETCH_AND_BUILD_WAREHOUSE = f"""
    WITH {CSV_LINES}, reports AS (FROM csv_lines WHERE reason IS NULL AND title IS NOT NULL),
    requests AS (
        SELECT title, row_number() OVER (ORDER BY min((file_name, line_no))) AS request_no FROM reports GROUP BY title),
    answers AS (
        SELECT title, response_id FROM requests JOIN film_responses ON asked_title = title
        QUALIFY row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, response_id DESC) = 1),
    films AS (
        SELECT response_id, replace(title, '.', '') AS film, true AS found
        FROM ({STAGE_FILM_DOCUMENTS}) WHERE response_id IN (SELECT response_id FROM answers)),
    loaded AS (
        FROM reports WHERE {_IS_VALID_REPORT} AND title IN (SELECT film FROM films)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1)
    SELECT title, request_no, response_id, coalesce(found, false) AS found, count(id) AS facts,
           coalesce(sum(revenue), 0)::BIGINT AS total_revenue
    FROM requests LEFT JOIN answers USING (title) LEFT JOIN films USING (response_id) LEFT JOIN loaded USING (title)
    GROUP BY ALL"""

REFRESH_WAREHOUSE = f"""
    WITH {_NEW_BRIDGE_PAIRS}
    SELECT 'dim_movies' AS table_name, (SELECT count(*) FROM stored_films) AS rows_before, count(*) AS rows_added
    FROM new_films
    UNION ALL SELECT 'dim_distribution', (SELECT count(*) FROM stored_distributors), count(DISTINCT distributor)
              FROM revenue_reports ANTI JOIN stored_distributors ON distributor = distributor_name
    UNION ALL SELECT 'dim_' || name, (SELECT count(*) FROM stored_members WHERE list_name = name),
                     (SELECT count(*) FROM new_members WHERE list_name = name) FROM {_LIST_NAMES}
    UNION ALL SELECT 'bridge_movie_' || name, (SELECT count(*) FROM stored_pairs WHERE list_name = name),
                     (SELECT count(*) FROM new_pairs WHERE list_name = name) FROM {_LIST_NAMES}
    UNION ALL SELECT 'fact_revenue', (SELECT count(*) FROM stored_revenue), count(*) FROM ({_facts_sql()})"""

RESUME_WAREHOUSE_BUILD = f"WITH {films_after_load_sql('(FROM stored_films LIMIT 0)')} {_facts_sql(condition='true')}"

BUILD_AND_RANK_MOVIES = f"""
    WITH documents AS (FROM film_documents), {LIST_ITEMS},
    facts AS (
        FROM revenue_reports WHERE {_IS_VALID_REPORT} AND title IN (SELECT replace(title, '.', '') FROM documents)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1),
    genres AS (SELECT DISTINCT {title_key_sql("title")} AS title_key, member_name FROM pieces WHERE list_name = 'genre')
    SELECT (row_number() OVER (ORDER BY sum(revenue) DESC, title))::INT AS rank_no,
           title, sum(revenue)::BIGINT AS total_revenue
    FROM facts JOIN genres ON {title_key_sql("title")} = title_key WHERE year(report_date) = 2022
    GROUP BY title QUALIFY rank_no <= 10"""

LOAD_DISTRIBUTOR_DIM = """
    SELECT (SELECT coalesce(max(distribution_id), 0) FROM stored_distributors)
               + row_number() OVER (ORDER BY distributor) AS distribution_id,
           distributor AS distributor_name
    FROM (SELECT distributor FROM revenue_reports WHERE distributor IS NOT NULL
          EXCEPT SELECT distributor_name FROM stored_distributors)"""

LOAD_FILM_DIM = f"WITH {films_after_load_sql()} FROM new_films"

LOAD_GENRE_DIM = f"""
    WITH {NEW_MEMBERS}
    SELECT member_id AS genre_id, member_name AS genre_name FROM new_members WHERE list_name = 'genre'"""

LOAD_PERSON_DIMS = f"""
    WITH {NEW_MEMBERS}
    SELECT list_name AS credit_role, member_id AS person_id, member_name AS person_name
    FROM new_members WHERE list_name != 'genre'"""

LOAD_GENRE_BRIDGE = f"""
    WITH {_NEW_BRIDGE_PAIRS}
    SELECT movie_id, member_id AS genre_id, member_name AS genre_name FROM new_pairs WHERE list_name = 'genre'"""

LOAD_PERSON_BRIDGES = f"""
    WITH {_NEW_BRIDGE_PAIRS}
    SELECT movie_id, list_name AS credit_role, member_id AS person_id, member_name AS person_name
    FROM new_pairs WHERE list_name != 'genre'"""

LOAD_LANGUAGE_COUNTRY_BRIDGES = f"""
    SELECT list_name, title_key,
           dense_rank() OVER (PARTITION BY list_name ORDER BY member_name) AS member_id, member_name
    FROM (SELECT DISTINCT list_name, {title_key_sql("title")} AS title_key, trim(piece) AS member_name
          FROM film_documents,
               LATERAL (VALUES ('language', languages), ('country', country)) AS lists(list_name, list_text),
               unnest(string_split(list_text, ',')) AS parts(piece))
    WHERE title_key IS NOT NULL AND member_name NOT IN ('', 'N/A')"""

LOAD_REVENUE_FACT = f"WITH {films_after_load_sql()} {_facts_sql()}"

LOAD_FACT_NORMALIZED_TITLES = f"WITH {films_after_load_sql()} " + _facts_sql(
    match=f"{title_key_sql('r.title')} = {title_key_sql('f.title')}",
    extra=", r.title NOT IN (SELECT title FROM films) AS recovered",
)

RECOVER_QUARANTINED_REPORTS = f"""
    WITH first_load AS (WITH films AS (FROM stored_films) {_facts_sql()})
    FROM ({LOAD_REVENUE_FACT}) ANTI JOIN first_load USING (revenue_id)"""

DELIVERY_CONTROL_TOTALS = f"""
    SELECT outcome, count(*) AS reports, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM (SELECT 'delivered' AS outcome, revenue FROM {REPORTS}
          UNION ALL SELECT 'loaded', revenue FROM ({LOAD_REVENUE_FACT})
          UNION ALL SELECT reason, revenue FROM ({FACT_REJECTS}))
    GROUP BY outcome
    UNION ALL SELECT 'unaccounted', 0, 0"""

EXTEND_CALENDAR = """
    SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_id, d::DATE AS full_date,
           year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day
    FROM (SELECT unnest(generate_series(least(min(report_date), DATE '2000-01-01'),
                                        greatest(max(report_date), DATE '2030-12-31'), INTERVAL 1 DAY)) AS d
          FROM revenue_reports)
    WHERE year(d) NOT BETWEEN 2000 AND 2030"""

REPLAY_YEARLY_KEY_LOADS = """
    SELECT row_number() OVER (ORDER BY load_year, actor_name) AS actor_id, actor_name, load_year
    FROM (SELECT trim(piece) AS actor_name, min(year(fetched_at))::INT AS load_year
          FROM film_documents, unnest(string_split(actors, ',')) AS parts(piece) GROUP BY ALL)"""
