"""Film document analytics: parsing, ratings, history, entity resolution and reconciliation with the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions import values
from reelmart.functions.text import is_placeholder, title_key
from reelmart.operators.components import cluster_by_shared_groups
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import (
    last_per_key,
    add_row_numbers,
    add_group_row_numbers,
)
from reelmart.star import StarSchema

# A change in any of these starts a new version of a film.
VERSIONED_ATTRIBUTES = ("title", "rated", "released", "runtime", "genre")


def parse_attributes(documents: DataFrame) -> DataFrame:
    """Parse years, dates, runtimes, scores, votes and dollar amounts. Malformed values become null."""
    parsed_columns = {
        "start_year": values.parse_start_year("release_year"),
        "released_on": values.parse_written_day("released"),
        "dvd_on": values.parse_written_day("dvd"),
        "runtime_minutes": values.parse_minutes("runtime"),
        "metascore": values.parse_integer("metascore", "int"),
        "imdb_rating": values.parse_decimal("imdb_rating"),
        "votes": values.parse_count("imdb_votes"),
        "box_office_dollars": values.parse_dollars("box_office"),
    }
    return (
        documents.withColumns(parsed_columns)
        .select("doc_no", *parsed_columns)
        .distinct()
    )


def ratings_long(documents: DataFrame) -> DataFrame:
    """Return one row per rating, with a ``score`` out of 100. Unrated documents keep one row with null ratings."""
    exploded = documents.selectExpr(
        "doc_no", "posexplode_outer(ratings) AS (rating_pos, rating)"
    )
    return (
        exploded.select("doc_no", "rating_pos", "rating.*")
        .distinct()
        .withColumn("score", values.parse_score("rating_value"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, placeholder and exact distinct counts and the max length of each string column in one scan."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot([], string_columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(string_columns)), F.lit(None), F.lit(0)
    )
    value_counts = (
        unpivoted.union(zero_counts)
        .groupBy("column_name", "value")
        .agg(F.expr("sum(rows) AS rows"))
    )
    return value_counts.groupBy("column_name").agg(
        F.expr("sum(IF(value IS NULL, rows, 0)) AS null_rows"),
        F.sum(F.when(is_placeholder("value"), F.col("rows")).otherwise(0)).alias(
            "placeholder_rows"
        ),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(length(value)) AS max_length"),
    )


def build_attribute_history(documents: DataFrame) -> DataFrame:
    """Build each film's SCD Type 2 history, with a validity period per version.

    Consecutive fetches are compared with a self-join on row number instead of a window. This avoids
    skew by spreading a frequently fetched film across many tasks.
    """
    keyed = documents.where(~is_placeholder("imdb_id"))
    fetches = keyed.select(
        F.struct("imdb_id", *VERSIONED_ATTRIBUTES).alias("state"),
        "fetched_at",
        "doc_no",
    )
    fetches = add_row_numbers(
        fetches.distinct(), ["state.imdb_id", "fetched_at", "doc_no"], "place"
    )
    with_previous = fetches.join(
        fetches.selectExpr("place + 1 AS place", "state AS previous"), "place", "left"
    )
    changes = with_previous.where("NOT state <=> previous").selectExpr(
        "state.*", "fetched_at AS valid_from", "place"
    )

    versions = add_group_row_numbers(changes, ["imdb_id"], ["place"], "version_no")
    end_times = versions.selectExpr(
        "imdb_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["imdb_id", "version_no"], "left").selectExpr(
        "imdb_id",
        "int(version_no) AS version_no",
        *VERSIONED_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def cluster_documents_by_film(documents: DataFrame) -> DataFrame:
    """Cluster documents into films: connected components linked by source key or by title and year."""
    by_key = documents.where(~is_placeholder("imdb_id")).select(
        "doc_no", F.array("imdb_id")
    )
    with_title_year = documents.dropna(subset=["title", "release_year"])
    by_title_year = with_title_year.select(
        "doc_no", F.array(title_key("title"), "release_year")
    )
    memberships = (
        by_key.union(by_title_year)
        .toDF("node", "group")
        .withColumn("group", F.to_json("group"))
    )
    nodes = documents.selectExpr("doc_no AS node").distinct()
    return cluster_by_shared_groups(nodes, memberships).withColumnRenamed(
        "node", "doc_no"
    )


def join_latest_document(
    films: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Return ``movie_id`` with ``doc_no`` and ``columns`` of the latest document for its title key and release year."""
    join_key = F.struct(title_key("title").alias("title_key"), "release_year").alias(
        "identity"
    )
    titled = documents.where("title IS NOT NULL").select(
        join_key, "fetched_at", "doc_no", *columns
    )
    latest = last_per_key(titled, ["identity"], ["fetched_at", "doc_no"])
    return lookup_join(films.select("movie_id", join_key), latest, "identity").select(
        "movie_id", "doc_no", *columns
    )


def compute_film_gross(star: StarSchema) -> DataFrame:
    """Compute ``gross`` per ``movie_id`` by summing revenue over all fact rows, regardless of date."""
    return star.facts.groupBy("movie_id").agg(F.expr("sum(revenue) AS gross"))


def reconcile_box_office(
    star: StarSchema, documents: DataFrame, tolerance_percent: int = 5
) -> DataFrame:
    """Reconcile each film's loaded revenue against its latest document with a valid box-office total."""
    valid_docs = documents.withColumn(
        "stated", values.parse_dollars("box_office")
    ).where("stated IS NOT NULL")
    status_expr = f"""
        CASE WHEN gross IS NULL THEN 'no_facts'
             WHEN abs(CAST(gross AS decimal(20)) - stated) * 100 <= stated * {tolerance_percent:d}BD THEN 'agrees'
             ELSE 'differs' END
    """
    joined = join_latest_document(star.films, valid_docs, "stated").join(
        compute_film_gross(star), "movie_id", "left"
    )
    return joined.selectExpr(
        "movie_id",
        "doc_no",
        "stated",
        "coalesce(gross, 0) AS loaded",
        "coalesce(gross, 0) - stated AS gap",
        f"{status_expr} AS verdict",
    )


def ratings_vs_revenue(star: StarSchema, documents: DataFrame) -> DataFrame:
    """Return the mean viewer rating and its correlation with log gross revenue for each genre."""
    rated = documents.withColumn("rating", values.parse_decimal("imdb_rating")).where(
        "rating IS NOT NULL"
    )
    films = join_latest_document(star.films, rated, "rating").join(
        compute_film_gross(star).where("gross > 0"), "movie_id"
    )
    can_correlate = (
        "count(*) >= 3 AND min(rating) < max(rating) AND min(gross) < max(gross)"
    )
    # Spark's corr raises an error for a constant column, even in a branch that is not taken.
    pearson = "try_divide(covar_pop(rating, ln(gross)), stddev_pop(rating) * stddev_pop(ln(gross)))"
    return (
        films.join(star.genre_links(), "movie_id")
        .groupBy("genre_name")
        .agg(
            F.expr("count(*) AS films"),
            F.expr("avg(rating) AS mean_rating"),
            F.expr(f"IF({can_correlate}, {pearson}, NULL) AS correlation"),
        )
    )
