"""Data marts derived from the star schema: revenue totals, dashboard rankings, film history and a wide export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.documents import VERSIONED_ATTRIBUTES, build_attribute_history
from reelmart.analytics.rankings import (
    ALL,
    build_all_rankings,
    filter_facts_by_year,
    aggregate_revenue_by_genre_year,
)
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.schema import TableSpec
from reelmart.sources.folders import Folder
from reelmart.sources.tables import Delivery, Table
from reelmart.star import StarSchema

GENRE_YEAR_REVENUE = TableSpec(
    "genre_year_revenue",
    dict(
        genre_name="string",
        revenue_year="int",
        revenue_before="bigint",
        revenue_added="bigint",
        total_revenue="bigint",
    ),
)

DASHBOARD_RANKINGS = TableSpec(
    "dashboard_rankings",
    dict(
        ranking="string",
        genre_filter="string",
        year_filter="string",
        rank_no="int",
        label="string",
        total_revenue="bigint",
    ),
)

FILM_HISTORY = TableSpec(
    "film_history",
    dict(
        imdb_id="string",
        version_no="int",
        **dict.fromkeys(VERSIONED_ATTRIBUTES, "string"),
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        is_current="boolean",
    ),
)

WIDE_REVENUE = TableSpec(
    "wide_revenue",
    dict(
        revenue_id="string",
        full_date="date",
        revenue_year="int",
        title="string",
        distributor_name="string",
        genres="array<string>",
        directors="array<string>",
        revenue="bigint",
        theaters="int",
    ),
)


def add_to_genre_year_mart(
    mart: Table, star: StarSchema, facts: DataFrame, delivery: Delivery
) -> DataFrame:
    """Incrementally add one delivery's facts to the totals, without reading earlier facts, and return the mart.

    ``revenue_before`` and ``revenue_added`` show the latest change. The update is idempotent
    per delivery.
    """
    increments = aggregate_revenue_by_genre_year(star, facts).selectExpr(
        "genre_name", "revenue_year", "0L AS before", "revenue AS added"
    )

    def merge_totals(stored_totals: DataFrame) -> DataFrame:
        combined = increments.union(
            stored_totals.selectExpr(
                "genre_name", "revenue_year", "total_revenue", "0L"
            )
        )
        return combined.groupBy("genre_name", "revenue_year").agg(
            F.expr("sum(before) AS revenue_before"),
            F.expr("sum(added) AS revenue_added"),
            F.expr("sum(before + added) AS total_revenue"),
        )

    mart.rewrite(merge_totals, delivery=delivery)
    return mart.read()


def publish_rankings(table: Table, star: StarSchema) -> DataFrame:
    """Overwrite the dashboard table with the rankings for every filter combination."""
    return table.replace(build_all_rankings(star))


def publish_film_history(table: Table, documents: DataFrame) -> DataFrame:
    """Overwrite the history table with the versions found in all documents fetched so far."""
    return table.replace(build_attribute_history(documents))


def wide_revenue(star: StarSchema, year: int | str = ALL) -> DataFrame:
    """Return one denormalized row per fact. Genres and directors are aggregated per film to avoid join fan-out."""
    is_director = F.expr("credit_role = 'director'")
    directors = lookup_join(
        star.credits.where(is_director), star.people.where(is_director), "person_id"
    )
    genres_and_directors = star.genre_links().unionByName(
        directors.select("movie_id", "person_name"), allowMissingColumns=True
    )
    films = (
        genres_and_directors.unionByName(
            star.films.select("movie_id", "title"), allowMissingColumns=True
        )
        .groupBy("movie_id")
        .agg(
            F.expr("max(title) AS title"),
            F.expr("sort_array(collect_set(genre_name)) AS genres"),
            F.expr("sort_array(collect_set(person_name)) AS directors"),
        )
        .where("title IS NOT NULL")
    )
    facts = filter_facts_by_year(star, year)
    enriched_facts = lookup_join(
        star.dated(facts), star.distributors, "distribution_id", keys_from=facts
    )
    return lookup_join(
        enriched_facts,
        materialize_for_size_estimate(films),
        "movie_id",
        keys_from=facts,
    ).select(*WIDE_REVENUE.columns)


def export_wide_revenue(
    output_path: str, star: StarSchema, year: int | str = ALL
) -> DataFrame:
    """Write the wide table as plain Parquet partitioned by ``revenue_year``, and return the whole export.

    The exported partitions (one year or all) are fully written before they replace the old ones,
    and a partition is removed if its year no longer has facts. No data is deleted: old partitions move to
    ``<output_path>.replaced`` for a retention job to clean up.
    """
    export_dir = Folder(star.spark, output_path)
    backup_path = f"{export_dir.absolute_path}.replaced/{uuid.uuid4().hex}"
    wide_revenue(star, year).hint("rebalance", "revenue_year").write.partitionBy(
        "revenue_year"
    ).parquet(f"{backup_path}/new")
    staging_dir = Folder(star.spark, f"{backup_path}/new")
    backup_dir = Folder(star.spark, backup_path)
    export_dir.create()
    partition_names = (
        {*export_dir.names(), *staging_dir.names()}
        if year == ALL
        else [f"revenue_year={int(year)}"]
    )
    for name in (name for name in partition_names if name.startswith("revenue_year=")):
        export_dir.move(name, backup_dir)
        staging_dir.move(name, export_dir)
    staging_dir.remove()
    return (
        star.spark.read.schema(WIDE_REVENUE.ddl)
        .parquet(output_path)
        .select(*WIDE_REVENUE.columns)
    )
