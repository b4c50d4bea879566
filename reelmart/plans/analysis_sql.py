"""DuckDB reference queries for the analysis jobs that have exact, deterministic results."""

from reelmart.plans.common_sql import (
    DATED_FACTS,
    DOCUMENTS,
    FILM_DAYS,
    GENRE_LINKS,
    GROSS,
    NON_PLACEHOLDER_PEOPLE,
    trim_sql,
    title_key_sql,
    latest_documents_sql,
)

_DECIMAL = "[0-9]+(?:[.][0-9]+)?"
_CREDITS = f"credits AS (SELECT DISTINCT * FROM stored_credits JOIN {NON_PLACEHOLDER_PEOPLE} USING (credit_role, person_id))"

_CO_STARS = f"""
    {_CREDITS}, actors AS (SELECT person_id FROM {NON_PLACEHOLDER_PEOPLE} WHERE credit_role = 'actor'),
    links AS MATERIALIZED (
        SELECT a.person_id, b.person_id AS other, count(*) AS weight
        FROM credits a JOIN credits b USING (movie_id, credit_role)
        WHERE credit_role = 'actor' AND a.person_id != b.person_id GROUP BY ALL)"""


def _if_matches_sql(column: str, pattern: str, value_expr: str) -> str:
    return f"if(regexp_full_match({column}, '{pattern}'), {value_expr}, NULL)"


def _parse_date_sql(column: str) -> str:
    return _if_matches_sql(
        column,
        "[0-9]{1,2} [A-Z][a-z]{2} [0-9]{4}",
        f"try_strptime({column}, '%d %b %Y')::DATE",
    )


RATINGS_LONG = f"""
    WITH entries AS (
        SELECT doc_no, (place - 1)::INT AS rating_pos, ratings[place].rating_source AS rating_source,
               ratings[place].rating_value AS rating_value
        FROM (SELECT *, unnest(if(len(ratings) > 0, generate_series(1, len(ratings)), [NULL])) AS place
              FROM {DOCUMENTS}))
    SELECT *, CASE WHEN regexp_full_match(rating_value, '{_DECIMAL}%') THEN rating_value[:-2]::DOUBLE
                   WHEN regexp_full_match(rating_value, '{_DECIMAL}/{_DECIMAL}')
                   THEN 100 * split_part(rating_value, '/', 1)::DOUBLE
                        / nullif(split_part(rating_value, '/', 2)::DOUBLE, 0) END AS score
    FROM entries"""

TYPED_FILM_ATTRIBUTES = f"""
    SELECT doc_no, {_if_matches_sql("release_year[:4]", "[0-9]{4}", "release_year[:4]::INT")} AS start_year,
           {_parse_date_sql("released")} AS released_on, {_parse_date_sql("dvd")} AS dvd_on,
           {_if_matches_sql("runtime", "[0-9]+ min", "try_cast(runtime[:-5] AS INT)")} AS runtime_minutes,
           {_if_matches_sql("metascore", "[0-9]+", "try_cast(metascore AS INT)")} AS metascore,
           {_if_matches_sql("imdb_rating", _DECIMAL, "try_cast(imdb_rating AS DOUBLE)")} AS imdb_rating,
           {_if_matches_sql("imdb_votes", "[0-9][0-9,]*", "try_cast(replace(imdb_votes, ',', '') AS BIGINT)")} AS votes,
           {_if_matches_sql("box_office", "[$][0-9][0-9,]*", "try_cast(replace(box_office[2:], ',', '') AS BIGINT)")}
               AS box_office_dollars
    FROM {DOCUMENTS}"""

RATINGS_VS_REVENUE = f"""
    SELECT genre_name, count(*) AS films, avg(rating) AS mean_rating,
           if(count(*) >= 3 AND count(DISTINCT rating) > 1 AND count(DISTINCT gross) > 1,
              corr(rating, ln(gross)), NULL) AS correlation
    FROM (SELECT movie_id, imdb_rating::DOUBLE AS rating
          FROM {latest_documents_sql(f"regexp_full_match(imdb_rating, '{_DECIMAL}')")})
    JOIN {GROSS} USING (movie_id) JOIN {GENRE_LINKS} USING (movie_id) WHERE gross > 0 GROUP BY genre_name"""

DISTRIBUTOR_MARKET_SHARE = f"""
    SELECT *, total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY revenue_year), 0) AS market_share,
           (rank() OVER (PARTITION BY revenue_year ORDER BY total_revenue DESC))::INT AS rank_no
    FROM (SELECT revenue_year, distributor_name, sum(revenue)::BIGINT AS total_revenue,
                 count(DISTINCT movie_id) AS films
          FROM {DATED_FACTS} JOIN stored_distributors USING (distribution_id) GROUP BY ALL)"""

GENRE_REVENUE_ALLOCATED = f"""
    SELECT revenue_year, genre_name, sum(revenue)::BIGINT AS full_revenue, sum(revenue / genres) AS allocated_revenue
    FROM (SELECT *, count(*) OVER (PARTITION BY revenue_id) AS genres
          FROM {DATED_FACTS} LEFT JOIN {GENRE_LINKS} USING (movie_id))
    GROUP BY ALL"""

MONTHLY_REVENUE_TREND = f"""
    WITH earned AS (
        SELECT genre_name, date_trunc('month', full_date)::DATE AS month_start, revenue
        FROM {DATED_FACTS} JOIN {GENRE_LINKS} USING (movie_id)),
    months AS (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM earned),
    filled AS (
        SELECT genre_name, month_start, coalesce(sum(revenue), 0)::BIGINT AS revenue
        FROM (FROM (SELECT DISTINCT genre_name FROM earned), months) LEFT JOIN earned USING (genre_name, month_start)
        GROUP BY ALL)
    SELECT *, (sum(revenue) OVER (by_month ROWS 11 PRECEDING))::BIGINT AS trailing_12m,
           revenue / nullif(lag(revenue, 12) OVER by_month, 0) AS ratio_to_last_year
    FROM filled WINDOW by_month AS (PARTITION BY genre_name ORDER BY month_start)"""

DAILY_CHART = f"""
    WITH {FILM_DAYS}
    SELECT d.full_date AS chart_date, d.movie_id, d.revenue, d.theaters,
           (rank() OVER (PARTITION BY d.full_date ORDER BY d.revenue DESC))::INT AS rank_no,
           d.revenue / nullif(b.revenue, 0) AS ratio_to_previous_day,
           (sum(d.revenue) OVER (PARTITION BY d.movie_id ORDER BY d.full_date))::BIGINT AS revenue_to_date
    FROM days d LEFT JOIN days b ON b.movie_id = d.movie_id AND b.full_date = d.full_date - 1"""

FILM_RUN_SUMMARY = f"""
    WITH {FILM_DAYS},
    openings AS (
        SELECT movie_id, full_date AS first_day FROM days
        QUALIFY coalesce(full_date - lag(full_date) OVER (PARTITION BY movie_id ORDER BY full_date) > 30, true)),
    runs AS (SELECT *, (row_number() OVER (PARTITION BY movie_id ORDER BY first_day))::INT AS run_no FROM openings)
    SELECT d.movie_id, run_no, first_day, max(full_date) AS last_day, count(*)::INT AS screen_days,
           sum(revenue)::BIGINT AS total_revenue,
           (sum(revenue) FILTER (full_date <= first_day + 6))::BIGINT AS opening_week_revenue,
           max(theaters) AS peak_theaters
    FROM days d ASOF JOIN runs r ON d.movie_id = r.movie_id AND full_date >= first_day GROUP BY ALL"""

FIT_REVENUE_DECAY = f"""
    WITH {FILM_DAYS},
    points AS (
        SELECT movie_id, full_date - min(full_date) OVER (PARTITION BY movie_id) AS x, ln(revenue) AS y
        FROM days WHERE revenue > 0)
    SELECT movie_id, count(*)::INT AS points, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
           if(slope < -0.000001, ln(2) / -slope, NULL) AS half_life_days
    FROM points GROUP BY movie_id HAVING count(*) >= 14"""

TOP_PEOPLE_BY_REVENUE = f"""
    WITH credits AS (FROM stored_credits JOIN {NON_PLACEHOLDER_PEOPLE} USING (credit_role, person_id))
    SELECT credit_role,
           (row_number() OVER (PARTITION BY credit_role
                               ORDER BY sum(revenue) DESC, person_name, person_id))::INT AS rank_no,
           person_id, person_name, sum(revenue)::BIGINT AS total_revenue, count(DISTINCT movie_id) AS films
    FROM {DATED_FACTS} JOIN credits USING (movie_id)
    GROUP BY credit_role, person_id, person_name QUALIFY rank_no <= 10"""

DIRECTOR_ACTOR_PAIRS = f"""
    WITH {_CREDITS}
    SELECT d.person_id AS director_id, a.person_id AS actor_id, d.person_name AS director_name,
           a.person_name AS actor_name, count(*) AS films, coalesce(sum(gross), 0)::BIGINT AS total_revenue
    FROM credits d JOIN credits a USING (movie_id) LEFT JOIN {GROSS} USING (movie_id)
    WHERE d.credit_role = 'director' AND a.credit_role = 'actor' GROUP BY ALL HAVING films >= 2"""

SIMILAR_FILMS_BY_CREDITS = f"""
    WITH {_CREDITS}, crews AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS crew FROM credits QUALIFY crew >= 3)
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*)::INT AS shared_people,
           count(*) / (a.crew + b.crew - count(*)) AS similarity
    FROM crews a JOIN crews b USING (credit_role, person_id) WHERE a.movie_id < b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.crew, b.crew HAVING similarity >= 0.5"""

ACTOR_NETWORKS = f"""
    WITH RECURSIVE {_CO_STARS},
    reach AS (
        SELECT person_id, person_id AS origin FROM actors
        WHERE person_id NOT IN (SELECT person_id FROM links WHERE other < person_id)
        UNION SELECT other, origin FROM reach JOIN links USING (person_id) WHERE origin < other)
    SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
    FROM (SELECT person_id, min(origin) AS network_id FROM reach GROUP BY ALL)"""

_PAGERANK_STEPS = ", ".join(
    f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT person_id, 0.15 / n + 0.85 * (coalesce(received, 0) + spread / n) AS score
        FROM actors
        LEFT JOIN (SELECT other AS person_id, sum(score * part) AS received
                   FROM scores_{step} JOIN parts USING (person_id) GROUP BY other) USING (person_id),
             (SELECT coalesce(sum(score), 0) AS spread FROM scores_{step} ANTI JOIN links USING (person_id)), total)"""
    for step in range(20)
)

ACTOR_INFLUENCE = f"""
    WITH {_CO_STARS}, total AS (SELECT count(*)::DOUBLE AS n FROM actors),
    parts AS MATERIALIZED (SELECT *, weight / sum(weight) OVER (PARTITION BY person_id) AS part FROM links),
    scores_0 AS (SELECT person_id, 1 / n AS score FROM actors, total), {_PAGERANK_STEPS}
    SELECT person_id, score, count(other) AS co_stars FROM scores_20 LEFT JOIN links USING (person_id) GROUP BY ALL"""

ACTOR_SEPARATION = f"""
    WITH RECURSIVE {_CO_STARS},
    centre AS (
        SELECT person_id FROM actors LEFT JOIN (FROM credits WHERE credit_role = 'actor') USING (person_id)
        GROUP BY person_id ORDER BY count(movie_id) DESC, person_id LIMIT 1),
    reached(person_id, degrees, via_person_id) USING KEY (person_id) AS (
        SELECT person_id, 0, NULL::BIGINT FROM centre
        UNION ALL
        SELECT other, min(degrees) + 1, min(person_id) FROM reached JOIN links USING (person_id)
        WHERE other NOT IN (SELECT person_id FROM recurring.reached) GROUP BY other)
    FROM actors LEFT JOIN reached USING (person_id)"""

# Inputs to the three ML models. Their predictions have no exact expected result.

OPENING_AND_TOTAL_REVENUE = f"""
    SELECT movie_id, movie_id % 5 = 0 AS held_out, (sum(revenue) FILTER (age < 7))::BIGINT AS opening_revenue,
           sum(revenue)::BIGINT AS total_revenue
    FROM (SELECT *, full_date - min(full_date) OVER (PARTITION BY movie_id) AS age FROM {DATED_FACTS})
    GROUP BY movie_id HAVING opening_revenue > 0 AND total_revenue > 0"""

PLOT_GENRES = f"""
    SELECT doc_no, if(len(genres) > 0, if(doc_no % 5 = 0, 'test', 'train'), 'unlabelled') AS data_split, genres
    FROM (SELECT *, list_filter([{trim_sql("piece")} FOR piece IN string_split(genre, ',')],
                                lambda name: name NOT IN ('', 'N/A')) AS genres
          FROM film_documents WHERE title IS NOT NULL AND plot NOT IN ('', 'N/A'))
    QUALIFY row_number() OVER (PARTITION BY {title_key_sql("title")} ORDER BY fetched_at DESC, doc_no DESC) = 1"""

RUN_SHAPES = f"""
    SELECT movie_id, {", ".join(f"sum(if(period = {period}, revenue, 0)) / sum(revenue)" for period in range(8))}
    FROM (SELECT *, least((full_date - min(full_date) OVER (PARTITION BY movie_id)) // 7, 7) AS period
          FROM {DATED_FACTS} WHERE revenue > 0)
    GROUP BY movie_id"""
