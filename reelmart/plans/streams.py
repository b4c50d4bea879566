"""Streaming jobs, run by replaying the archived feeds.

Each feed is split into ``parts`` deliveries. After each delivery the query starts, processes the available
data and stops, so every delivery after the first also exercises a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.feeds import FILM_DOCUMENTS, REVENUE_REPORTS
from reelmart.loads.dimensions import load_films
from reelmart.model import DIM_DATE, FACT_REVENUE, MEMBER_DIMENSIONS, MEMBER_LISTS
from reelmart.plans.loading import FACT_TABLES
from reelmart.plans.results import union_attribute_frames, with_distributor_names
from reelmart.runtime import (
    run_in_parallel,
    new_scoped_scratch_path,
    short_lived_scratch,
)
from reelmart.schema import TableSpec
from reelmart.sources.replay import deliveries, land_csv_files, land_rows
from reelmart.sources.snapshot import Snapshot
from reelmart.streaming import loads, totals, waiting_reports
from reelmart.streaming.batches import read_feed
from reelmart.warehouse import Warehouse

PARTS = 2


def stream_csv_landing(
    spark: SparkSession, data_dir: str, parts: int = PARTS
) -> DataFrame:
    """Stage CSV files as they land, and return the ingestion ledger.

    The ledger has one row per file, with its header validity, staged and rejected line counts, and revenue.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with short_lived_scratch():
        landing_dir = new_scoped_scratch_path(spark, "csv")
        for delivery in deliveries(snapshot.csv_lines, F.hash("file_name"), parts):
            land_csv_files(delivery, landing_dir)
            loads.stage_landing_files(warehouse, landing_dir).awaitTermination()
    return warehouse.read(loads.LANDING_LEDGER)


def stream_fact_load(
    spark: SparkSession, data_dir: str, parts: int = PARTS
) -> DataFrame:
    """Load the films, append incoming reports to a copy of the fact table, and return the appended rows.

    Produces the same facts as the batch load, regardless of how the feed is split.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.copy([*FACT_TABLES, DIM_DATE])
    fact_table = warehouse.table(FACT_REVENUE)
    start_version = fact_table.version
    load_films(warehouse, snapshot.documents)
    _replay_feed(
        snapshot.reports,
        REVENUE_REPORTS,
        "row_no",
        parts,
        partial(loads.load_arriving_reports, warehouse),
    )
    return with_distributor_names(warehouse, fact_table.appended_since(start_version))


def stream_member_dimensions(
    spark: SparkSession, data_dir: str, parts: int = PARTS
) -> DataFrame:
    """Incrementally load copies of the four member dimensions from incoming documents, and return the new members.

    Surrogate keys are contiguous and never change, but their assignment depends on arrival order.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.copy(MEMBER_DIMENSIONS)
    _replay_feed(
        snapshot.documents,
        FILM_DOCUMENTS,
        "doc_no",
        parts,
        partial(loads.load_arriving_members, warehouse),
    )
    appended = (
        warehouse.read(spec).join(snapshot.read(spec), list(spec.key), "left_anti")
        for spec in MEMBER_DIMENSIONS
    )
    return union_attribute_frames(MEMBER_LISTS, appended, "dimension_name", "member")


def stream_daily_totals(
    spark: SparkSession, data_dir: str, parts: int = PARTS
) -> DataFrame:
    """Update totals per day and distributor as reports arrive, and return the final table.

    Reports are deduplicated by id. Those arriving over a week late are included and also totaled separately.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _replay_feed(
        snapshot.reports,
        REVENUE_REPORTS,
        "row_no",
        parts,
        partial(totals.keep_daily_totals, warehouse),
    )
    return warehouse.read(totals.DAILY_TOTALS)


def stream_top_titles(
    spark: SparkSession, data_dir: str, parts: int = PARTS
) -> DataFrame:
    """Update each week's top ten titles as reports and corrections arrive, and return the final table.

    A correction retracts the previous revenue for its id, even if that belonged to another week or title.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _replay_feed(
        snapshot.reports,
        REVENUE_REPORTS,
        "row_no",
        parts,
        partial(totals.keep_weekly_top_titles, warehouse),
    )
    return warehouse.read(totals.WEEKLY_TOP_TITLES)


def stream_reports_await_documents(
    spark: SparkSession, data_dir: str, parts: int = PARTS
) -> DataFrame:
    """Match the report stream to the document stream, buffering each report for up to 30 days.

    A report's state is ``ready`` if a document for its title had already arrived, ``waited`` if one arrived
    within the window, and ``expired`` otherwise.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    report_deliveries = deliveries(
        snapshot.reports.select("row_no", "title", "received_at"),
        F.col("received_at"),
        parts,
    )
    document_deliveries = deliveries(
        snapshot.documents.select("doc_no", "title", "fetched_at"),
        F.col("fetched_at"),
        parts,
    )
    with short_lived_scratch():
        landing_dirs = {
            feed: new_scoped_scratch_path(spark, feed.name)
            for feed in (REVENUE_REPORTS, FILM_DOCUMENTS)
        }
        for delivery_pair in zip(report_deliveries, document_deliveries, strict=True):
            run_in_parallel(
                spark,
                *(
                    partial(land_rows, *args)
                    for args in zip(delivery_pair, landing_dirs.values(), strict=True)
                ),
            )
            reports, documents = (
                read_feed(spark, landing_dir, feed)
                for feed, landing_dir in landing_dirs.items()
            )
            waiting_reports.match_reports(
                warehouse, reports, documents
            ).awaitTermination()
    waiting_reports.expire_waiting_reports(warehouse)
    return waiting_reports.read_settled_reports(warehouse)


def _replay_feed(
    rows: DataFrame,
    feed: TableSpec,
    order: str,
    parts: int,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    with short_lived_scratch():
        landing_dir = new_scoped_scratch_path(rows.sparkSession, feed.name)
        for delivery in deliveries(rows, F.col(order), parts):
            land_rows(delivery, landing_dir)
            start_query(
                read_feed(rows.sparkSession, landing_dir, feed)
            ).awaitTermination()
