"""Streaming versions of the batch loads: CSV staging, the fact table and the member dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.loads.dimensions import load_distributors, load_member_lists
from reelmart.loads.facts import (
    DimensionLookups,
    to_staging_schema,
    validate_reports,
    get_stored_fact_ids,
    write_facts_and_rejects,
)
from reelmart.loads.revenue_files import (
    REJECTED_LINES,
    get_rejected_lines,
    get_valid_lines,
    parse_files,
)
from reelmart.model import (
    FACT_REVENUE,
    MEMBER_LISTS,
    STG_REVENUES,
    MultiValuedAttribute,
)
from reelmart.operators.joins import fits_broadcast, anti_join_aggregated
from reelmart.operators.reshape import union_all
from reelmart.runtime import run_in_parallel, materialize
from reelmart.schema import TableSpec
from reelmart.sources.folders import Folder
from reelmart.sources.landing import add_line_positions, scan_lines
from reelmart.streaming.batches import (
    deduplicate_stream,
    checkpoint_folder,
    source_name,
    start,
)
from reelmart.warehouse import Warehouse

# When the title lookup is too large to broadcast, the join key is salted into this many buckets to reduce skew.
TITLE_SALT_BUCKETS = 16

LANDING_LEDGER = TableSpec(
    "landing_ledger",
    dict(
        file_name="string",
        readable="boolean",
        staged_lines="bigint",
        rejected_lines="bigint",
        staged_revenue="bigint",
    ),
)


def stage_landing_files(
    warehouse: Warehouse, csv_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each CSV file to staging once as it lands, quarantine its invalid lines and record it in the ledger."""
    stage_batch = partial(_stage_files, folder=csv_folder)
    return start(
        scan_lines(warehouse.spark.readStream, csv_folder),
        warehouse,
        "csv_landing",
        stage_batch,
        interval,
    )


def _stage_files(warehouse: Warehouse, scanned: DataFrame, folder: str) -> None:
    parsed = parse_files(add_line_positions(scanned, folder))
    file_stats = parsed.groupBy("file_name", "readable").agg(
        F.expr("count_if(reason IS NULL) AS staged_lines"),
        F.expr("count_if(reason != 'header') AS rejected_lines"),
        F.expr("coalesce(sum(IF(reason IS NULL, revenue, NULL)), 0) AS staged_revenue"),
    )
    run_in_parallel(
        warehouse.spark,
        partial(warehouse.append, STG_REVENUES, get_valid_lines(parsed)),
        partial(warehouse.quarantine, REJECTED_LINES, get_rejected_lines(parsed)),
        partial(warehouse.append, LANDING_LEDGER, file_stats),
    )


def load_arriving_reports(
    warehouse: Warehouse, reports: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of reports to the fact table, adding new distributors. Reports are never dropped for being late.

    The state store tracks every loaded id, so a batch does not scan existing facts. Whenever another job has
    changed the fact table since the stream last ran, the state is reseeded with the stored ids. An id stays in
    the state even if its fact is deleted; ``retry_quarantine`` can load such reports. The film and date
    dimensions are read as of the start of the stream.
    """
    name = "fact_load"
    fact_table = warehouse.table(FACT_REVENUE)
    lookups = DimensionLookups.of(warehouse)
    seed_path = f"{checkpoint_folder(warehouse, name)}/stored_ids"
    seeded_version = fact_table.version
    if (
        fact_table.last_source != source_name(name)
        or not Folder(warehouse.spark, seed_path).exists()
    ):
        fact_table.read().selectExpr("revenue_id AS id").write.mode("append").parquet(
            seed_path
        )
    seed_ids = (
        warehouse.spark.readStream.schema("id string")
        .parquet(seed_path)
        .selectExpr("id", "false AS is_new")
    )
    unique_ids = deduplicate_stream(
        seed_ids.union(
            _filter_loadable_reports(reports, lookups).selectExpr("id", "true")
        ),
        ["id"],
        ["is_new"],
    )

    def load_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.where("is_new IS NOT FALSE"))
        batch_reports = batch_df.where("is_new IS NULL").drop("is_new")
        load_distributors(batch_warehouse, batch_reports)
        batch_lookups = lookups._replace(
            distributors=DimensionLookups.of(batch_warehouse).distributors
        )
        if fact_table.last_source == source_name(name):
            valid_ids = (
                batch_lookups.resolve(batch_reports)
                .where("defect IS NULL")
                .select("id")
                .distinct()
            )
            existing_ids = anti_join_aggregated(
                valid_ids, batch_df.where("is_new"), "id"
            ).selectExpr("id AS revenue_id")
        elif fact_table.version == seeded_version:
            # This batch may have been planned before the seed ids were written.
            existing_ids = get_stored_fact_ids(batch_warehouse)
        else:
            raise RuntimeError(
                "another job has changed the fact while the stream ran; start the stream again"
            )
        write_facts_and_rejects(
            batch_warehouse,
            validate_reports(batch_reports, batch_lookups, existing_ids),
        )

    return start(
        union_all([to_staging_schema(reports), unique_ids]),
        warehouse,
        name,
        load_batch,
        interval,
    )


def _filter_loadable_reports(
    reports: DataFrame, lookups: DimensionLookups
) -> DataFrame:
    """Filter a stream to the reports that can be loaded as facts if their id is new."""
    dates = F.broadcast(lookups.days.select("report_date"))
    titles = lookups.films.select("title")
    candidates = reports.dropna(subset=["id", "revenue", "distributor"]).join(
        dates, "report_date"
    )
    if fits_broadcast(titles):
        return candidates.join(F.broadcast(titles), "title")
    salted_titles = titles.withColumn(
        "salt", F.explode(F.lit(list(range(TITLE_SALT_BUCKETS))))
    )
    return candidates.withColumn(
        "salt", F.pmod(F.hash("row_no"), TITLE_SALT_BUCKETS)
    ).join(salted_titles, ["title", "salt"])


def load_arriving_members(
    warehouse: Warehouse,
    documents: DataFrame,
    lists: Sequence[MultiValuedAttribute] = MEMBER_LISTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally load the member dimensions from a stream of documents."""
    attribute_values = documents.select(*(attribute.column for attribute in lists))
    return start(
        attribute_values,
        warehouse,
        "member_dimensions",
        partial(load_member_lists, lists=lists),
        interval,
    )
