"""Star schema load jobs: the full build, and individual loads that run against a copy of the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import model
from reelmart.analytics import rankings
from reelmart.feeds import FILM_DOCUMENTS, REVENUE_REPORTS
from reelmart.functions.text import PLACEHOLDERS
from reelmart.loads import bridges, checks, dimensions, extraction, facts
from reelmart.loads.build import (
    BuildOptions,
    build_from_feeds,
    build_from_files,
    fetch_and_build,
)
from reelmart.model import CREDIT_LISTS, GENRES, MultiValuedAttribute
from reelmart.operators.joins import lookup_join
from reelmart.plans.results import (
    union_attribute_frames,
    with_distributor_names,
    with_member_names,
)
from reelmart.runtime import (
    run_in_parallel,
    new_scoped_scratch_path,
    new_scratch_path,
    short_lived_scratch,
)
from reelmart.sources.landing import land_responses
from reelmart.sources.replay import land_csv_files
from reelmart.sources.snapshot import Snapshot
from reelmart.warehouse import Warehouse

FACT_TABLES = (model.FACT_REVENUE, model.DIM_MOVIES, model.DIM_DISTRIBUTION)

LANGUAGES_AND_COUNTRIES = (
    MultiValuedAttribute("language", "languages", placeholders=PLACEHOLDERS),
    MultiValuedAttribute("country", "country", placeholders=PLACEHOLDERS),
)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from landed CSV files and API responses, and return row counts for its 14 tables.

    This is the main end-to-end job. It writes the archived CSV lines and responses to landing directories,
    then calls ``build_from_files``.
    """
    data = Snapshot(spark, data_dir)
    with short_lived_scratch():
        csv_dir = new_scoped_scratch_path(spark, "csv")
        responses_dir = new_scoped_scratch_path(spark, "responses")
        run_in_parallel(
            spark,
            partial(land_csv_files, data.csv_lines, csv_dir),
            partial(land_responses, data.responses, responses_dir),
        )
        return build_from_files(
            spark, csv_dir, responses_dir, new_scratch_path(spark, "warehouse")
        ).row_counts()


def fetch_and_build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the CSV files, fetch metadata for every staged title, and build the star schema in one run.

    Archived responses replace the live API. Returns one row per title with its request, its response,
    whether a film was ``found``, and its fact count and total revenue in the resulting warehouse.
    """
    data = Snapshot(spark, data_dir)
    with short_lived_scratch():
        csv_dir = new_scoped_scratch_path(spark, "csv")
        fetch_responses = extraction.make_recorded_source(data.responses)
        land_csv_files(data.csv_lines, csv_dir)
        warehouse = fetch_and_build(
            spark, csv_dir, fetch_responses, new_scratch_path(spark, "warehouse")
        )
    requests = warehouse.read(extraction.TITLE_REQUESTS)
    staged = warehouse.read(model.STG_MOVIES).selectExpr("response_id", "true AS found")
    responses = (
        fetch_responses(requests)
        .selectExpr("asked_title AS title", "response_id")
        .join(staged, "response_id", "left")
    )
    film_totals = warehouse.facts.groupBy("movie_id").agg(
        F.expr("count(*) AS facts"), F.expr("sum(revenue) AS revenue")
    )
    title_totals = (
        film_totals.join(warehouse.films, "movie_id")
        .groupBy("title")
        .sum("facts", "revenue")
    )
    return (
        requests.join(responses, "title", "left")
        .join(title_totals.toDF("title", "facts", "total_revenue"), "title", "left")
        .fillna({"found": False, "facts": 0, "total_revenue": 0})
        .select("title", "request_no", "response_id", "found", "facts", "total_revenue")
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds into a copy of the stored warehouse, and return each table's initial and added row counts.

    This is the routine incremental load. It only appends new rows; existing rows and keys are unchanged.
    """
    data = Snapshot(spark, data_dir)
    warehouse = data.copy(model.LOADED_TABLES)
    counts_before = warehouse.row_counts(model.LOADED_TABLES).withColumnRenamed(
        "row_count", "rows_before"
    )
    counts_after = build_from_feeds(
        data.reports, data.documents, warehouse.folder
    ).row_counts(model.LOADED_TABLES)
    counts = counts_before.join(counts_after, "table_name")
    return counts.selectExpr(
        "table_name", "rows_before", "row_count - rows_before AS rows_added"
    )


def resume_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an initial build before the fact load, resume it, and return the final fact table.

    Resuming uses the same call as the initial run and requires no cleanup. Completed tables are skipped,
    which preserves their keys.
    """
    data = Snapshot(spark, data_dir)
    build = partial(
        build_from_feeds,
        data.reports,
        data.documents,
        new_scratch_path(spark, "warehouse"),
    )
    options = BuildOptions(delivery="first")
    build(replace(options, stop_after="dimensions"))
    warehouse = build(options)
    return with_distributor_names(warehouse, warehouse.facts)


def build_and_rank_movies(
    spark: SparkSession,
    data_dir: str,
    genre: str = rankings.ALL,
    year: int | str = 2022,
) -> DataFrame:
    """Build the dashboard's source tables from the feeds, then rank the titles.

    This is the minimal pipeline from a delivery to a dashboard metric. It skips the person tables.
    """
    data = Snapshot(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    warehouse = build_from_feeds(
        data.reports, data.documents, warehouse_dir, BuildOptions(lists=[GENRES])
    )
    # All versions of a title have the same genres here, so it doesn't matter which one the facts reference.
    return rankings.top_movies(warehouse, genre, year)


def load_distributor_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new distributors from the feed to their dimension, and return the inserted rows.

    Names are matched exactly, so each spelling gets its own key. Reports with a null distributor are skipped.
    """
    data = Snapshot(spark, data_dir)
    return dimensions.load_distributors(
        data.copy([model.DIM_DISTRIBUTION]), data.reports
    )


def load_film_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new films and new versions of existing films to their dimension, and return the inserted rows.

    The natural key is the title without periods, plus year, rating, release date and runtime. Surrogate keys
    continue from the stored maximum in natural key order, so key assignment is deterministic.
    """
    data = Snapshot(spark, data_dir)
    return dimensions.load_films(data.copy([model.DIM_MOVIES]), data.documents)


def load_genre_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new genres from the documents to their dimension, and return the inserted rows.

    The genre list is split on commas, with periods removed and surrounding spaces trimmed.
    """
    data = Snapshot(spark, data_dir)
    return dimensions.load_members(
        data.copy([GENRES.dimension]), data.documents, GENRES
    )


def load_person_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new directors, writers and actors to their dimensions, and return the inserted rows.

    Periods in names are preserved, and each role has its own surrogate key sequence.
    """
    data = Snapshot(spark, data_dir)
    warehouse = data.copy(role.dimension for role in CREDIT_LISTS)
    appended = dimensions.load_member_lists(warehouse, data.documents, CREDIT_LISTS)
    return union_attribute_frames(CREDIT_LISTS, appended, "credit_role", "person")


def load_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load films and genres, append missing pairs to the bridge table, and return the inserted rows.

    A document's genres are linked to every film row with a matching title, ignoring periods, surrounding
    spaces and case. This load is append-only; ``sync_genre_bridge`` also deletes stale pairs.
    """
    data = Snapshot(spark, data_dir)
    warehouse = data.copy([model.DIM_MOVIES, GENRES.dimension, GENRES.bridge])
    (pairs,) = bridges.load_dimensions_and_bridges(warehouse, data.documents, [GENRES])
    return with_member_names(warehouse, GENRES, pairs).select(
        "movie_id", "genre_id", "genre_name"
    )


def load_person_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load films and people, append missing credits to the three bridge tables, and return the inserted rows.

    Films are matched as in ``load_genre_bridge``. A name matches all its stored spellings, ignoring periods.
    """
    data = Snapshot(spark, data_dir)
    credit_tables = [
        spec for role in CREDIT_LISTS for spec in (role.dimension, role.bridge)
    ]
    warehouse = data.copy([model.DIM_MOVIES, *credit_tables])
    appended = bridges.load_dimensions_and_bridges(
        warehouse, data.documents, CREDIT_LISTS
    )
    pairs_with_names = map(
        partial(with_member_names, warehouse), CREDIT_LISTS, appended
    )
    credits = union_attribute_frames(
        CREDIT_LISTS, pairs_with_names, "credit_role", "person"
    )
    return credits.select("movie_id", "credit_role", "person_id", "person_name")


def load_language_country_bridges(
    spark: SparkSession,
    data_dir: str,
    lists: Sequence[MultiValuedAttribute] = LANGUAGES_AND_COUNTRIES,
) -> DataFrame:
    """Build a dimension and a title-key bridge table for each attribute in ``lists``, and return the pairs.

    Any delimited attribute can be modelled the same way as genres. Defaults to languages and countries,
    excluding placeholder values.
    """
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    appended = run_in_parallel(
        spark,
        *(
            partial(bridges.load_title_list, warehouse, data.documents, attr)
            for attr in lists
        ),
    )
    pairs = union_attribute_frames(
        lists,
        map(partial(with_member_names, warehouse), lists, appended),
        "list_name",
        "member",
    )
    return pairs.select("list_name", "title_key", "member_id", "member_name")


def load_revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load films and distributors, append new reports to the fact table, and return the inserted rows.

    A valid report has an id, revenue, a distributor, a date in the date dimension and an exact film title
    match. The first valid report for each new id is loaded, and all others are quarantined.
    """
    return with_distributor_names(*_load_fact(Snapshot(spark, data_dir)))


def load_fact_normalized_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts by normalized title, flagging rows that exact matching would reject as ``recovered``.

    The film dimension strips periods, so a title like "Dr. Vale" gets no revenue under exact matching.
    """
    data = Snapshot(spark, data_dir)
    warehouse = data.copy(FACT_TABLES)
    dimensions.load_fact_dimensions(warehouse, data.reports, data.documents)
    classified_reports = facts.load_facts(
        warehouse, facts.to_staging_schema(data.reports), forgiving_titles=True
    )
    exact_titles = (
        warehouse.films.select("title").distinct().withColumn("recovered", F.lit(False))
    )
    flagged_facts = lookup_join(
        facts.accepted(classified_reports, "title"), exact_titles, "title", "left"
    ).fillna({"recovered": True})
    return with_distributor_names(warehouse, flagged_facts, "recovered")


def recover_quarantined_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reports, load their films in a second run, then retry the quarantined reports.

    Films are a late-arriving dimension: reports often arrive before their title's metadata is fetched.
    Returns the recovered facts, which would otherwise be lost.
    """
    data = Snapshot(spark, data_dir)
    warehouse = data.copy(FACT_TABLES)
    for delivery in [
        (data.reports, FILM_DOCUMENTS.empty(spark)),
        (REVENUE_REPORTS.empty(spark), data.documents),
    ]:
        build_from_feeds(*delivery, warehouse.folder)
    return with_distributor_names(warehouse, facts.retry_quarantine(warehouse))


def delivery_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, and reconcile delivered report counts and revenue against the written tables.

    Returns one row each for delivered, loaded and every rejection reason, plus an ``unaccounted`` row
    that must be zero.
    """
    data = Snapshot(spark, data_dir)
    warehouse, appended = _load_fact(data)
    return checks.compute_control_totals(
        facts.to_staging_schema(data.reports),
        appended,
        warehouse.read(facts.REJECTED_REPORTS),
    )


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to cover every report date, and return the inserted rows.

    Reports outside the dimension's range are rejected. The range stays contiguous, and existing rows are
    unchanged.
    """
    data = Snapshot(spark, data_dir)
    return dimensions.extend_calendar(data.copy([model.DIM_DATE]), data.reports)


def replay_yearly_key_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the actor dimension with one load per fetch year, keeping surrogate keys dense and stable.

    Actors get the keys that the original deliveries would have assigned. ``load_year`` identifies the load
    that inserted each actor.
    """
    data = Snapshot(spark, data_dir)
    return dimensions.load_members_by_year(
        Warehouse.scratch(spark), data.documents, model.ACTORS
    )


def _load_fact(data: Snapshot) -> tuple[Warehouse, DataFrame]:
    warehouse = data.copy(FACT_TABLES)
    fact_table = warehouse.table(model.FACT_REVENUE)
    start_version = fact_table.version
    dimensions.load_fact_dimensions(warehouse, data.reports, data.documents)
    with short_lived_scratch():
        facts.load_facts(warehouse, facts.to_staging_schema(data.reports))
    return warehouse, fact_table.appended_since(start_version)
