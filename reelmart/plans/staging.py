"""Staging jobs for raw input: CSV files, film service responses and the list of titles to request."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmart.loads import csv_tables, extraction, responses, revenue_files
from reelmart.model import REPORT_COLUMNS, STG_REVENUES
from reelmart.operators.constraints import enforce_constraints
from reelmart.runtime import new_scoped_scratch_path, short_lived_scratch
from reelmart.sources.landing import land_responses, read_responses
from reelmart.sources.replay import land_csv_files
from reelmart.sources.snapshot import Snapshot
from reelmart.warehouse import Warehouse


def stage_revenue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived CSV files to a landing directory, stage them, and return the staged reports.

    All downstream loads read from staging, so strings are cast to their target types here. Each file's
    delimiter is detected from its header. Duplicate records are kept, and invalid lines are quarantined.
    """
    snapshot = Snapshot(spark, data_dir)
    with short_lived_scratch():
        landing_dir = new_scoped_scratch_path(spark, "csv")
        land_csv_files(snapshot.csv_lines, landing_dir)
        return revenue_files.stage_files(Warehouse.scratch(spark), landing_dir).select(
            *REPORT_COLUMNS
        )


def load_csv_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived CSV files, stage them by field position, and return the rows with file name and line number.

    Intended for sources with unreliable headers. The delimiter, date format and presence of a header are
    inferred from each file's contents.
    """
    with short_lived_scratch():
        landing_dir = new_scoped_scratch_path(spark, "csv")
        land_csv_files(Snapshot(spark, data_dir).csv_lines, landing_dir)
        loaded = csv_tables.load_by_position(
            Warehouse.scratch(spark), landing_dir, STG_REVENUES
        )
    return loaded.selectExpr(
        "source_file AS file_name", "row_no AS line_no", *REPORT_COLUMNS
    )


def csv_rejects(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Quarantine every CSV line that cannot be staged, with its file name, line number and rejection reason.

    Gives the data provider the exact lines to fix. Only the first failed check is reported for each line, in
    the order bad_header, bad_shape, bad_id, bad_date, bad_revenue, bad_theaters.
    """
    snapshot = Snapshot(spark, data_dir)
    invalid_lines = revenue_files.get_rejected_lines(
        revenue_files.parse_lines(snapshot.csv_lines)
    )
    rejects = Warehouse.scratch(spark).quarantine(
        revenue_files.REJECTED_LINES, invalid_lines
    )
    if strict:
        enforce_constraints(revenue_files.build_line_checks(rejects))
    return rejects


def stage_film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived responses to a landing directory, stage them, and return the flattened documents.

    Returns one row per accepted response, with 30 string columns. Fields are mapped by name, so a missing or
    new key cannot shift values into the wrong column.
    """
    snapshot = Snapshot(spark, data_dir)
    with short_lived_scratch():
        landing_dir = new_scoped_scratch_path(spark, "responses")
        land_responses(snapshot.responses, landing_dir)
        return responses.stage_responses(
            Warehouse.scratch(spark), read_responses(spark, landing_dir)
        )


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as accepted or assign it a rejection reason.

    Distinguishes service failures (http_error), malformed bodies (not_json, not_object) and unknown titles
    (refused), which need different handling.
    """
    snapshot = Snapshot(spark, data_dir)
    return responses.triage_responses(
        Warehouse.scratch(spark), snapshot.responses
    ).select("response_id", "outcome", "error_text")


def flatten_json_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every leaf value of each JSON object response with its flattened key.

    Requires no schema, so it also shows fields that staging drops. A flattened key is the leaf's path joined
    with underscores, e.g. Ratings_0_Source. If two leaves share a key, the later one is kept.
    """
    return responses.extract_json_leaves(Snapshot(spark, data_dir).responses)


def flatten_documents_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the JSON object responses into a wide table with one column per flattened key.

    Useful for exploring documents in tools that require flat columns. The output schema depends on the data.
    """
    return responses.pivot_documents(Snapshot(spark, data_dir).responses)


def flatten_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the nested documents to the staging schema by name, preserving extra ratings as JSON.

    Shows the staging row for each document, with the data that staging would drop in ``rescued``.
    """
    return responses.convert_documents_to_staging(
        Snapshot(spark, data_dir).documents, extras="rescue"
    )


def document_key_drift(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report schema drift between the keys of accepted responses and the keys that staging expects.

    Gives early warning that the service has added or dropped a field. Returns one row per flattened key, with
    the number of responses with and without it and the id of the first response that contains it.
    """
    drift = responses.detect_key_drift(Snapshot(spark, data_dir).responses)
    if strict:
        enforce_constraints(responses.build_drift_checks(drift))
    return drift


def title_worklist(
    spark: SparkSession,
    data_dir: str,
    allowance: int = extraction.TRIAL_TITLES,
    constants: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write one request per reported title, in order of first appearance.

    To limit API calls, each title is requested once and the first run is capped at ``allowance`` titles.
    ``constants`` are query parameters sent with every request and must not include the API key.
    """
    snapshot = Snapshot(spark, data_dir)
    requests = extraction.title_requests(snapshot.reports, allowance, constants)
    return (
        Warehouse.scratch(spark)
        .replace(extraction.TITLE_REQUESTS, requests)
        .drop("parameters")
    )


def title_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each requested title, and write the titles to retry as the next work list.

    A title is done once it has been found, and not_found once the service reports no match. Later failed
    requests do not change either status.
    """
    snapshot = Snapshot(spark, data_dir)
    return extraction.plan_retries(
        Warehouse.scratch(spark).table(extraction.TITLES_TO_RETRY), snapshot.responses
    )
