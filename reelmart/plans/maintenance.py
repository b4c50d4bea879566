"""Maintenance jobs for a loaded warehouse: merges, film history, data marts and exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.loads import dimensions, facts, marts, merges, statements
from reelmart.model import (
    BRIDGES,
    DIM_DATE,
    DIM_DISTRIBUTION,
    DIM_MOVIES,
    FACT_REVENUE,
    GENRES,
    MEMBER_DIMENSIONS,
    MEMBER_LISTS,
)
from reelmart.plans.results import union_attribute_frames
from reelmart.runtime import run_in_parallel, new_scratch_path, short_lived_scratch
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Delivery
from reelmart.warehouse import Warehouse

# Sample analyst cleanup script. Some statements violate warehouse constraints and are rejected.
CLEAN_UP = (
    "DELETE FROM fact_revenue WHERE date_id < 20130101",
    """UPDATE fact_revenue SET revenue = 0
       WHERE distribution_id IN (SELECT distribution_id FROM dim_distribution WHERE distributor_name = '-')""",
    "UPDATE fact_revenue SET revenue = NULL WHERE theaters IS NULL",
    "UPDATE fact_revenue SET date_id = date_id + 1 WHERE date_id > 20180000",
    "DELETE FROM dim_genre WHERE genre_name = 'N/A'",
    "DELETE FROM bridge_movie_genre WHERE genre_id IN (SELECT genre_id FROM dim_genre WHERE genre_name = 'N/A')",
    "DELETE FROM dim_genre WHERE genre_name = 'N/A'",
    r"UPDATE dim_genre SET genre_name = 'Drama' WHERE genre_name = 'Children\'s'",
    """INSERT INTO bridge_movie_genre
       SELECT movie_id, explode(misc) FROM (
           SELECT movie_id, (SELECT collect_list(genre_id) FROM dim_genre WHERE genre_name = 'Misc') AS misc
           FROM dim_movies ANTI JOIN bridge_movie_genre USING (movie_id)
       )""",
)

# Predicates that split the archived feed into three deliveries, in arrival order.
DELIVERIES = {
    "before 2022": "year(received_at) < 2022",
    "2022": "year(received_at) = 2022",
    "after 2022": "year(received_at) > 2022",
}


def warehouse_sql_changes(
    spark: SparkSession, data_dir: str, script: Sequence[str] = CLEAN_UP
) -> DataFrame:
    """Run INSERT, UPDATE and DELETE statements on a copy of the stored warehouse, and return each outcome.

    A statement that would violate a constraint is not ``applied`` and has no effect. The target table's row
    count and the total revenue are read back after every statement.
    """
    tables = [
        FACT_REVENUE,
        DIM_MOVIES,
        DIM_DISTRIBUTION,
        DIM_DATE,
        GENRES.dimension,
        GENRES.bridge,
    ]
    warehouse = Snapshot(spark, data_dir).copy(tables)
    results = []
    for statement_no, (table, matched_count, error) in enumerate(
        statements.execute_statements(warehouse, script), start=1
    ):
        (revenue,) = warehouse.facts.selectExpr("coalesce(sum(revenue), 0)").first()
        results.append(
            (
                statement_no,
                error is None,
                matched_count,
                table and warehouse.read(table).count(),
                revenue,
            )
        )
    schema = "statement_no int, applied boolean, matched_rows bigint, rows_after bigint, revenue_after bigint"
    return spark.createDataFrame(results, schema)


def withdraw_delivery(
    spark: SparkSession, data_dir: str, delivery: str = "2022"
) -> DataFrame:
    """Load the feed as three deliveries, roll back ``delivery``, and return the changes to its facts.

    A fact is replaced if a later delivery has a valid report with the same id, and removed otherwise.
    """
    data = Snapshot(spark, data_dir)
    warehouse = data.copy([FACT_REVENUE, DIM_MOVIES, DIM_DISTRIBUTION, DIM_DATE])
    dimensions.load_films(warehouse, data.documents)
    for name, predicate in DELIVERIES.items():
        delivery_warehouse = warehouse.for_delivery(Delivery(name))
        reports = data.reports.where(predicate)
        with short_lived_scratch():
            dimensions.load_distributors(delivery_warehouse, reports)
            facts.load_facts(delivery_warehouse, facts.to_staging_schema(reports))
    return facts.roll_back_delivery(warehouse, delivery)


def upsert_revenue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the fact table, and return every row with its merge action.

    The regular load is append-only. Here the latest report for each id updates revenue and theaters, or
    is inserted if its film, date and distributor exist in the dimensions.
    """
    data = Snapshot(spark, data_dir)
    warehouse = data.copy([FACT_REVENUE, DIM_MOVIES, DIM_DISTRIBUTION, DIM_DATE])
    return merges.with_merge_actions(
        warehouse,
        FACT_REVENUE,
        merges.merge_revenue_corrections(warehouse, data.reports),
    )


def upsert_current_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest documents into a copy of the film dimension, and return every row with its merge action.

    For teams that want one row per film (SCD Type 1) instead of one per version. The merge key is title and
    release year.
    """
    data = Snapshot(spark, data_dir)
    warehouse = data.copy([DIM_MOVIES])
    return merges.with_merge_actions(
        warehouse, DIM_MOVIES, merges.merge_current_films(warehouse, data.documents)
    )


def sync_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the genre bridge table with the latest documents, and return the changes.

    The regular load is append-only, so stale pairs would otherwise remain after a genre is corrected.
    """
    data = Snapshot(spark, data_dir)
    return merges.sync_genre_bridge(
        data.copy([DIM_MOVIES, GENRES.dimension, GENRES.bridge]), data.documents
    )


def purge_placeholder_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete "N/A" and empty genres and people from a copy of the warehouse, and return the deleted bridge rows.

    Otherwise the placeholder ranks as the most-credited director and appears as a separate genre.
    """
    warehouse = Snapshot(spark, data_dir).copy([*MEMBER_DIMENSIONS, *BRIDGES])
    removed = run_in_parallel(
        spark,
        *(partial(merges.purge_placeholders, warehouse, attr) for attr in MEMBER_LISTS),
    )
    pairs = union_attribute_frames(MEMBER_LISTS, removed, "list_name", "member")
    return pairs.select("list_name", "movie_id", "member_id", "member_name")


def film_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each film's versions with their validity periods (SCD Type 2).

    Supports point-in-time queries. A version starts whenever the fetched attributes differ from the previous
    fetch, and is valid until the next version.
    """
    data = Snapshot(spark, data_dir)
    return marts.publish_film_history(
        Warehouse.scratch(spark).table(marts.FILM_HISTORY), data.documents
    )


def refresh_genre_year_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored facts by genre and year, then incrementally add the feed's new facts.

    This avoids re-aggregating existing facts. The mart tracks applied deliveries to prevent double
    counting.
    """
    data = Snapshot(spark, data_dir)
    mart = Warehouse.scratch(spark).table(marts.GENRE_YEAR_REVENUE)
    marts.add_to_genre_year_mart(mart, data, data.facts, Delivery("stored"))
    new_facts = facts.preview_facts(data, facts.to_staging_schema(data.reports))
    return marts.add_to_genre_year_mart(mart, data, new_facts, Delivery("feed"))


def export_wide_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a denormalized table with one row per fact, partitioned by year.

    Genres and directors are arrays, so analysts can sum revenue without joins or double counting.
    """
    return marts.export_wide_revenue(
        new_scratch_path(spark, "export"), Snapshot(spark, data_dir)
    )
