"""DuckDB SQL reference queries for the data quality checks."""

from reelmart.feeds import DOCUMENT_TEXT_COLUMNS
from reelmart.plans.common_sql import (
    CALENDAR,
    DESCRIBED_FILMS,
    FILM_DAYS,
    GROSS,
    IN_CALENDAR,
    LIST_ITEMS,
    REPORTS,
    trim_sql,
    films_after_load_sql,
    title_key_sql,
    latest_documents_sql,
)

_KNOWN_KEYS = f"""
    known AS (SELECT {title_key_sql("title")} AS known_key FROM film_documents WHERE title IS NOT NULL
              UNION SELECT {title_key_sql("title")} FROM stored_films)"""

CHECK_REQUIRED_VALUES = """
    SELECT 'revenue_reports' AS table_name, row_no AS source_no, column_name
    FROM revenue_reports,
         LATERAL (VALUES ('id', id IS NULL), ('report_date', report_date IS NULL), ('title', title IS NULL),
                         ('revenue', revenue IS NULL), ('distributor', distributor IS NULL)) AS v(column_name, missing)
    WHERE missing
    UNION SELECT 'film_documents', doc_no, 'title' FROM film_documents WHERE title IS NULL"""

CHECK_REVENUE_ID_UNIQUE = """
    SELECT id AS revenue_id, count(*) AS staged_rows, count(s.revenue) > 0 AS is_stored,
           list_unique(list(r.revenue) || list(s.revenue))::BIGINT AS revenue_values, min(row_no) AS first_row_no
    FROM revenue_reports r LEFT JOIN stored_revenue s ON id = s.revenue_id WHERE id IS NOT NULL
    GROUP BY id HAVING staged_rows > 1 OR is_stored"""

CHECK_BRIDGE_PAIRS_UNIQUE = f"""
    WITH documents AS (FROM film_documents WHERE title IS NOT NULL), {LIST_ITEMS}
    SELECT list_name AS bridge_name, {title_key_sql("title")} AS title_key, {trim_sql("member_name")} AS member_key,
           count(*) AS occurrences, count(DISTINCT doc_no) AS documents
    FROM pieces GROUP BY ALL HAVING occurrences > 1"""


def _foreign_key_check_sql(
    child: str, key: str, parent: str, name_column: str | None = None
) -> str:
    placeholder_filter = (
        f"WHERE {name_column} NOT IN ('N/A', '-', '')" if name_column else ""
    )
    return f"""
        SELECT '{child}' AS child_table, '{key.split()[-1]}' AS child_column,
               (SELECT count(*) FROM {child}) AS rows_checked, count(*) AS orphan_rows,
               count(DISTINCT ({key})) AS orphan_keys
        FROM {child} ANTI JOIN (FROM {parent} {placeholder_filter}) USING ({key})"""


CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    [
        _foreign_key_check_sql("stored_revenue", "movie_id", "stored_films"),
        _foreign_key_check_sql("stored_revenue", "date_id", CALENDAR),
        _foreign_key_check_sql(
            "stored_revenue",
            "distribution_id",
            "stored_distributors",
            "distributor_name",
        ),
        _foreign_key_check_sql("stored_film_genres", "movie_id", "stored_films"),
        _foreign_key_check_sql(
            "stored_film_genres", "genre_id", "stored_genres", "genre_name"
        ),
        _foreign_key_check_sql("stored_credits", "movie_id", "stored_films"),
        _foreign_key_check_sql(
            "stored_credits", "credit_role, person_id", "stored_people", "person_name"
        ),
    ]
)

FACT_REJECTS = f"""
    WITH judged AS (
        SELECT *, CASE WHEN id IS NULL THEN 'no_id'
                       WHEN id IN (SELECT revenue_id FROM stored_revenue) THEN 'already_stored'
                       WHEN revenue IS NULL THEN 'no_revenue'
                       WHEN ({IN_CALENDAR}) IS NOT TRUE THEN 'no_date'
                       WHEN distributor IS NULL THEN 'no_distributor'
                       WHEN (title IN (SELECT title FROM stored_films UNION SELECT title FROM ({DESCRIBED_FILMS})))
                           IS NOT TRUE THEN 'no_film' END AS defect
        FROM {REPORTS})
    SELECT row_no, id, coalesce(defect, 'repeated_id') AS reason, revenue FROM judged
    QUALIFY defect IS NOT NULL OR row_number() OVER (PARTITION BY id, defect ORDER BY row_no) > 1"""

STAGING_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
           count(*) FILTER ({name} IN ('N/A', '')) AS placeholder_rows,
           count(DISTINCT {name}) AS distinct_values, max(length({name}))::INT AS max_length
    FROM film_documents""" for name in DOCUMENT_TEXT_COLUMNS)

AMBIGUOUS_FILM_TITLES = f"""
    WITH shared AS (
        SELECT title, count(*) AS film_rows, count(DISTINCT release_year) AS release_years
        FROM ({DESCRIBED_FILMS} UNION SELECT title, release_year, rated, released, runtime FROM stored_films)
        GROUP BY ALL HAVING film_rows > 1)
    SELECT title, film_rows, release_years, count(row_no) AS reports,
           coalesce(sum(revenue), 0)::BIGINT AS reported_revenue
    FROM shared LEFT JOIN {REPORTS} USING (title) GROUP BY ALL"""

ENRICHMENT_BACKLOG = f"""
    WITH {_KNOWN_KEYS},
    backlog AS (
        SELECT {title_key_sql("title")} AS title_key, arg_min(title, row_no) AS ask_title, count(*) AS reports,
               coalesce(sum(revenue), 0)::BIGINT AS waiting_revenue
        FROM {REPORTS} WHERE title IS NOT NULL AND title_key NOT IN (FROM known) GROUP BY title_key)
    SELECT *, row_number() OVER (ORDER BY waiting_revenue DESC, title_key) AS priority_no FROM backlog"""

# DuckDB computes edit distance on bytes, so first map each pair's characters to single-byte characters.
SUGGEST_TITLE_MATCHES = f"""
    WITH {_KNOWN_KEYS},
    unknown AS (SELECT {title_key_sql("title")} AS title_key FROM revenue_reports WHERE title IS NOT NULL EXCEPT FROM known),
    pairs AS (
        SELECT title_key, known_key, title_key || known_key AS both_keys
        FROM unknown JOIN known ON abs(length(title_key) - length(known_key)) <= 2),
    alphabets AS MATERIALIZED (
        SELECT *, if(strlen(both_keys) = length(both_keys), '',
                     array_to_string(list_sort(list_distinct(string_split(both_keys, ''))), '')) AS used,
               (SELECT string_agg(chr(n::INT), '' ORDER BY n) FROM range(1, 128) AS codes(n)) AS bytes
        FROM pairs),
    near AS (
        SELECT title_key, known_key AS suggested_key,
               levenshtein(translate(title_key, used, bytes), translate(known_key, used, bytes))::INT AS distance
        FROM alphabets WHERE distance <= 2
        QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY distance, known_key) = 1)
    FROM unknown LEFT JOIN near USING (title_key)"""

PERSON_SPELLING_VARIANTS = f"""
    WITH variants AS (
        SELECT credit_role, person_id, person_name, min(person_id) OVER alike AS keep_person_id FROM stored_people
        WINDOW alike AS (PARTITION BY credit_role, {trim_sql("person_name")}) QUALIFY count(*) OVER alike > 1),
    films AS (
        SELECT credit_role, keep_person_id, count(DISTINCT movie_id) AS group_films
        FROM variants LEFT JOIN stored_credits USING (credit_role, person_id) GROUP BY ALL)
    FROM variants JOIN films USING (credit_role, keep_person_id)"""

_STATED_BOX_OFFICE = "try_cast(replace(box_office[2:], ',', '') AS BIGINT)"

RECONCILE_BOX_OFFICE = f"""
    SELECT movie_id, doc_no, {_STATED_BOX_OFFICE} AS stated, coalesce(gross, 0) AS loaded, loaded - stated AS gap,
           CASE WHEN gross IS NULL THEN 'no_facts' WHEN abs(gap)::HUGEINT * 20 <= stated THEN 'agrees'
                ELSE 'differs' END AS verdict
    FROM {latest_documents_sql(f"regexp_full_match(box_office, '[$][0-9][0-9,]*') AND {_STATED_BOX_OFFICE} IS NOT NULL")}
    LEFT JOIN {GROSS} USING (movie_id)"""

FILM_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE documents AS (
        SELECT DISTINCT doc_no, imdb_id, {title_key_sql("title")} AS title_key, release_year FROM film_documents),
    links AS (
        SELECT a.doc_no, b.doc_no AS other FROM documents a JOIN documents b USING (imdb_id)
        WHERE imdb_id NOT IN ('', 'N/A')
        UNION SELECT a.doc_no, b.doc_no FROM documents a JOIN documents b USING (title_key, release_year)),
    reach AS (
        SELECT doc_no, doc_no AS origin FROM documents
        UNION SELECT other, origin FROM reach JOIN links USING (doc_no) WHERE origin < other)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT doc_no, min(origin) AS cluster_id FROM reach GROUP BY ALL)"""

DISTRIBUTOR_SPELLING_VARIANTS = f"""
    WITH names AS (
        SELECT distributor_name, distributor_name IN (SELECT distributor_name FROM stored_distributors) AS is_stored,
               (SELECT count(*) FROM revenue_reports WHERE distributor = distributor_name) AS feed_rows
        FROM (SELECT distributor_name FROM stored_distributors
              UNION SELECT distributor FROM revenue_reports WHERE distributor IS NOT NULL))
    SELECT *, first(distributor_name) OVER (firm ORDER BY is_stored DESC, feed_rows DESC, distributor_name) AS keep_name
    FROM names WINDOW firm AS (PARTITION BY {title_key_sql("distributor_name")}) QUALIFY count(*) OVER firm > 1"""

FEED_TIMELINESS = f"""
    SELECT distributor, count(*) AS reports, count(*) FILTER (delay > 7) AS late_reports,
           list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS median_days,
           list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_days, max(delay) AS max_days
    FROM (SELECT distributor, (received_at::DATE - report_date)::INT AS delay FROM {REPORTS})
    WHERE distributor IS NOT NULL AND delay IS NOT NULL GROUP BY distributor"""

REPORTING_GAPS = f"""
    WITH {FILM_DAYS},
    numbered AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY full_date) AS day_no FROM days)
    SELECT a.movie_id, a.full_date + 1 AS first_missing_day, (b.full_date - a.full_date - 1)::INT AS missing_days,
           missing_days * (a.revenue + b.revenue) / 2 AS estimated_revenue
    FROM numbered a JOIN numbered b ON a.movie_id = b.movie_id AND a.day_no + 1 = b.day_no
    WHERE b.full_date - a.full_date BETWEEN 2 AND 30"""

SUSPECT_TAKINGS = f"""
    WITH {FILM_DAYS}
    SELECT movie_id, full_date, revenue, list_sort(nearby)[(len(nearby) + 1) // 2] AS usual_revenue
    FROM (SELECT *, list(revenue) OVER (PARTITION BY movie_id ORDER BY full_date
                                        ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW) AS nearby
          FROM days)
    WHERE len(nearby) >= 3 AND usual_revenue > 0 AND (revenue > 10 * usual_revenue OR 10 * revenue < usual_revenue)"""

RESOLVE_REMAKE_REPORTS = f"""
    WITH {films_after_load_sql()},
    candidates AS (
        SELECT title, movie_id, max(movie_id) OVER (PARTITION BY title) AS newest_id,
               if(regexp_full_match(released, '[0-9]{{1,2}} [A-Z][a-z]{{2}} [0-9]{{4}}'),
                  try_strptime(released, '%d %b %Y')::DATE, NULL) AS released_on
        FROM films QUALIFY count(*) OVER (PARTITION BY title) > 1)
    SELECT row_no, movie_id,
           CASE WHEN released_on <= report_date THEN 'released' WHEN released_on > report_date THEN 'preview'
                ELSE 'undated' END AS basis,
           released_on, movie_id != newest_id AS reassigned, revenue
    FROM revenue_reports JOIN candidates USING (title) WHERE report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY released_on > report_date, abs(released_on - report_date), movie_id DESC) = 1"""
