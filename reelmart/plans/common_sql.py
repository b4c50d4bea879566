"""DuckDB SQL fragments shared by the reference queries."""


def trim_sql(text: str) -> str:
    """Build SQL that removes periods and trims. DuckDB's ``trim`` strips exactly the Unicode space separators."""
    return f"trim(replace({text}, '.', ''))"


def title_key_sql(title: str) -> str:
    return f"lower({trim_sql(title)})"


IN_CALENDAR = "report_date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'"
DATE_ID = "strftime(report_date, '%Y%m%d')::INT"
REPORTS = "(SELECT DISTINCT * FROM revenue_reports)"
DOCUMENTS = "(SELECT DISTINCT * FROM film_documents)"
NON_PLACEHOLDER_PEOPLE = (
    "(SELECT * FROM stored_people WHERE person_name NOT IN ('N/A', ''))"
)
GROSS = (
    "(SELECT movie_id, sum(revenue)::BIGINT AS gross FROM stored_revenue GROUP BY ALL)"
)
GENRE_LINKS = "(SELECT movie_id, genre_name FROM stored_film_genres JOIN stored_genres USING (genre_id))"

CALENDAR = """(
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date, year(d)::INT AS revenue_year
    FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(d))"""

DATED_FACTS = f"(SELECT * FROM stored_revenue JOIN {CALENDAR} USING (date_id))"

FILM_DAYS = f"""
    days AS (
        SELECT movie_id, full_date, sum(revenue)::BIGINT AS revenue, sum(theaters)::BIGINT AS theaters
        FROM {DATED_FACTS} GROUP BY ALL)"""

# Explode the four list columns of a ``documents`` relation, normalizing each item to match its dimension table.
LIST_ITEMS = f"""
    pieces AS (
        SELECT doc_no, title, list_name, if(list_name = 'genre', {trim_sql("piece")}, trim(piece)) AS member_name
        FROM documents,
             LATERAL (VALUES ('genre', genre), ('director', director), ('writer', writer), ('actor', actors))
                 AS lists(list_name, list_text),
             unnest(string_split(list_text, ',')) AS parts(piece))"""

NEW_MEMBERS = f"""
    documents AS (FROM film_documents), {LIST_ITEMS},
    stored_members AS (
        SELECT 'genre' AS list_name, genre_id AS member_id, genre_name AS member_name FROM stored_genres
        UNION ALL SELECT credit_role, person_id, person_name FROM stored_people WHERE credit_role != 'genre'),
    new_members AS (
        SELECT list_name,
               (SELECT coalesce(max(member_id), 0) FROM stored_members s WHERE s.list_name = n.list_name)
                   + row_number() OVER (PARTITION BY list_name ORDER BY member_name) AS member_id,
               member_name
        FROM (SELECT list_name, member_name FROM pieces EXCEPT SELECT list_name, member_name FROM stored_members) n)"""

DESCRIBED_FILMS = """
    SELECT replace(title, '.', '') AS title, release_year, rated, released, runtime
    FROM film_documents WHERE title IS NOT NULL"""


def films_after_load_sql(films_table: str = "stored_films") -> str:
    return f"""
    new_films AS (
        SELECT (SELECT coalesce(max(movie_id), 0) FROM {films_table})
                   + row_number() OVER (ORDER BY title, release_year, rated, released, runtime) AS movie_id, *
        FROM ({DESCRIBED_FILMS} EXCEPT SELECT title, release_year, rated, released, runtime FROM {films_table})),
    films AS (FROM {films_table} UNION ALL BY NAME FROM new_films)"""


def latest_documents_sql(predicate: str) -> str:
    """Build SQL joining each stored film by title key and release year to its latest document matching ``predicate``."""
    return f"""(
        SELECT movie_id, d.* FROM stored_films f
        JOIN film_documents d
          ON {title_key_sql("f.title")} = {title_key_sql("d.title")} AND f.release_year IS NOT DISTINCT FROM d.release_year
        WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, doc_no DESC) = 1)"""
