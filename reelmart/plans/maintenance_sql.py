"""DuckDB SQL reference queries for the expected results of the maintenance jobs."""

from reelmart.plans.common_sql import (
    CALENDAR,
    DATE_ID,
    DATED_FACTS,
    DESCRIBED_FILMS,
    DOCUMENTS,
    GENRE_LINKS,
    IN_CALENDAR,
    trim_sql,
    latest_documents_sql,
)

_STORED_KEYS = """
    JOIN (SELECT title, max(movie_id) AS movie_id FROM stored_films GROUP BY ALL) USING (title)
    JOIN (SELECT distributor_name AS distributor, max(distribution_id) AS distribution_id
          FROM stored_distributors GROUP BY ALL) USING (distributor)"""

UPSERT_REVENUE_CORRECTIONS = f"""
    WITH latest AS (
        FROM revenue_reports WHERE id IS NOT NULL AND revenue IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1)
    SELECT revenue_id, movie_id, date_id, distribution_id, coalesce(r.revenue, s.revenue) AS revenue,
           if(id IS NULL, s.theaters, r.theaters) AS theaters,
           if(id IS NULL OR (r.revenue = s.revenue AND r.theaters IS NOT DISTINCT FROM s.theaters),
              'unchanged', 'updated') AS merge_action
    FROM stored_revenue s LEFT JOIN latest r ON id = revenue_id
    UNION ALL
    SELECT id, movie_id, {DATE_ID}, distribution_id, revenue, theaters, 'inserted'
    FROM latest {_STORED_KEYS} WHERE {IN_CALENDAR} AND id NOT IN (SELECT revenue_id FROM stored_revenue)"""

UPSERT_CURRENT_FILMS = """
    WITH newest AS (
        SELECT * REPLACE (replace(title, '.', '') AS title) FROM film_documents d WHERE title IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY replace(d.title, '.', ''), release_year ORDER BY fetched_at DESC, doc_no DESC) = 1)
    SELECT movie_id, f.title, f.release_year, if(doc_no IS NULL, f.rated, d.rated) AS rated,
           if(doc_no IS NULL, f.released, d.released) AS released, if(doc_no IS NULL, f.runtime, d.runtime) AS runtime,
           if(doc_no IS NULL OR [f.rated, f.released, f.runtime] IS NOT DISTINCT FROM [d.rated, d.released, d.runtime],
              'unchanged', 'updated') AS merge_action
    FROM stored_films f LEFT JOIN newest d ON f.title = d.title AND f.release_year IS NOT DISTINCT FROM d.release_year
    UNION ALL
    SELECT (SELECT coalesce(max(movie_id), 0) FROM stored_films) + row_number() OVER (ORDER BY title, release_year),
           title, release_year, rated, released, runtime, 'inserted'
    FROM newest d
    ANTI JOIN stored_films f ON f.title = d.title AND f.release_year IS NOT DISTINCT FROM d.release_year"""

SYNC_GENRE_BRIDGE = f"""
    WITH described AS (FROM {latest_documents_sql("genre IS NOT NULL")}),
    wanted AS (
        SELECT movie_id, {trim_sql("piece")} AS genre_name
        FROM described, unnest(string_split(genre, ',')) AS parts(piece)),
    present AS (FROM {GENRE_LINKS} SEMI JOIN described USING (movie_id))
    SELECT *, 'add' AS change_kind FROM (FROM wanted EXCEPT FROM present)
    UNION ALL SELECT *, 'remove' FROM (FROM present EXCEPT FROM wanted)"""

FILM_ATTRIBUTE_HISTORY = f"""
    WITH starts AS (
        SELECT *, [title, rated, released, runtime, genre] AS state FROM {DOCUMENTS} WHERE imdb_id NOT IN ('', 'N/A')
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY imdb_id ORDER BY fetched_at, doc_no))
    SELECT imdb_id, (row_number() OVER film)::INT AS version_no, title, rated, released, runtime, genre,
           fetched_at AS valid_from, lead(fetched_at) OVER film AS valid_to, valid_to IS NULL AS is_current
    FROM starts WINDOW film AS (PARTITION BY imdb_id ORDER BY fetched_at, doc_no)"""

REFRESH_GENRE_YEAR_MART = f"""
    WITH facts AS (
        SELECT movie_id, revenue_year, revenue AS old_revenue, 0 AS new_revenue
        FROM {DATED_FACTS} JOIN stored_films USING (movie_id)
        UNION ALL
        SELECT movie_id, year(report_date)::INT, 0, revenue FROM revenue_reports {_STORED_KEYS}
        WHERE id IS NOT NULL AND revenue IS NOT NULL AND {IN_CALENDAR}
          AND id NOT IN (SELECT revenue_id FROM stored_revenue)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1)
    SELECT genre_name, revenue_year, sum(old_revenue)::BIGINT AS revenue_before,
           sum(new_revenue)::BIGINT AS revenue_added, sum(old_revenue + new_revenue)::BIGINT AS total_revenue
    FROM facts JOIN {GENRE_LINKS} USING (movie_id) GROUP BY ALL"""

EXPORT_WIDE_REVENUE = f"""
    WITH genre_lists AS (
        SELECT movie_id, list_sort(list(DISTINCT genre_name)) AS genres FROM {GENRE_LINKS} GROUP BY ALL),
    director_lists AS (
        SELECT movie_id, list_sort(list(DISTINCT person_name)) AS directors
        FROM stored_credits JOIN stored_people USING (credit_role, person_id)
        WHERE credit_role = 'director' GROUP BY ALL)
    SELECT revenue_id, full_date, revenue_year, title, distributor_name,
           coalesce(genres, []) AS genres, coalesce(directors, []) AS directors, revenue, theaters
    FROM {DATED_FACTS} JOIN stored_films USING (movie_id) JOIN stored_distributors USING (distribution_id)
    LEFT JOIN genre_lists USING (movie_id) LEFT JOIN director_lists USING (movie_id)"""

PURGE_PLACEHOLDER_MEMBERS = """
    FROM (SELECT 'genre' AS list_name, movie_id, genre_id AS member_id, genre_name AS member_name
          FROM stored_film_genres JOIN stored_genres USING (genre_id)
          UNION ALL
          SELECT credit_role, movie_id, person_id, person_name
          FROM stored_credits JOIN stored_people USING (credit_role, person_id)
          WHERE credit_role IN ('director', 'writer', 'actor'))
    WHERE member_name IN ('N/A', '')"""

WITHDRAW_DELIVERY = f"""
    WITH firsts AS (
        SELECT id, row_no, revenue, sign(year(received_at) - 2022) AS delivery FROM revenue_reports
        WHERE id IS NOT NULL AND revenue IS NOT NULL AND distributor IS NOT NULL AND {IN_CALENDAR}
          AND id NOT IN (SELECT revenue_id FROM stored_revenue)
          AND title IN (SELECT title FROM stored_films UNION SELECT title FROM ({DESCRIBED_FILMS}))
        QUALIFY row_number() OVER (PARTITION BY id, delivery ORDER BY row_no) = 1)
    SELECT gone.id AS revenue_id, if(later.id IS NULL, 'removed', 'replaced') AS change_kind,
           gone.row_no AS old_row_no, gone.revenue AS old_revenue,
           later.row_no AS new_row_no, later.revenue AS new_revenue
    FROM firsts gone LEFT JOIN firsts later ON later.id = gone.id AND later.delivery = 1
    WHERE gone.delivery = 0 AND gone.id NOT IN (SELECT id FROM firsts WHERE delivery = -1)"""

WAREHOUSE_SQL_CHANGES = f"""
    WITH facts AS (
        SELECT *, distribution_id IN (SELECT distribution_id FROM stored_distributors WHERE distributor_name = '-')
            AS is_dash
        FROM stored_revenue WHERE date_id >= 20130101),
    kept_pairs AS (FROM stored_film_genres ANTI JOIN (FROM stored_genres WHERE genre_name = 'N/A') USING (genre_id)),
    counts AS (
        SELECT count(*) AS facts, coalesce(sum(revenue), 0) AS revenue_first,
               coalesce(sum(revenue) FILTER (NOT is_dash), 0) AS revenue_then,
               count(*) FILTER (is_dash) AS dashes, count(*) FILTER (theaters IS NULL) AS unhoused,
               count(*) FILTER (date_id > 20180000) AS recent,
               count(*) FILTER (date_id > 20180000 AND date_id + 1 NOT IN (SELECT date_id FROM {CALENDAR})) AS strays,
               (SELECT count(*) FROM stored_revenue) AS stored,
               (SELECT count(*) FROM stored_genres) AS genres,
               (SELECT count(*) FROM stored_genres WHERE genre_name = 'N/A') AS blanks,
               (SELECT count(*) FROM stored_genres WHERE genre_name = 'Children''s') AS renamed,
               (SELECT count(*) FROM stored_genres WHERE genre_name = 'Drama') AS dramas,
               (SELECT count(*) FROM {GENRE_LINKS} WHERE genre_name = 'N/A') AS blank_pairs,
               (SELECT count(*) FROM stored_film_genres) AS pairs,
               (SELECT count(*) FROM stored_films ANTI JOIN kept_pairs USING (movie_id))
                   * (SELECT count(*) FROM stored_genres WHERE genre_name = 'Misc') AS added
        FROM facts)
    SELECT steps.*, if(statement_no = 1, revenue_first, revenue_then)::BIGINT AS revenue_after
    FROM counts, LATERAL (VALUES
        (1, true, stored - facts, facts),
        (2, true, dashes, facts),
        (3, unhoused = 0, unhoused, facts),
        (4, strays = 0, recent, facts),
        (5, blank_pairs = 0, blanks, genres - if(blank_pairs = 0, blanks, 0)),
        (6, true, blank_pairs, pairs - blank_pairs),
        (7, true, if(blank_pairs = 0, 0, blanks), genres - blanks),
        (8, renamed = 0 OR renamed + dramas = 1, renamed, genres - blanks),
        (9, true, added, pairs - blank_pairs + added)) AS steps(statement_no, applied, matched_rows, rows_after)"""
