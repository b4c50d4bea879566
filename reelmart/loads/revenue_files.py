"""Parse landed revenue CSV lines and load them into the typed staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.csv_fields import SEPARATORS, split_fields
from reelmart.functions.values import parse_integer, parse_iso_day, parse_uuid
from reelmart.model import REPORT_COLUMNS, STG_REVENUES
from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.runtime import run_in_parallel, short_lived_scratch
from reelmart.schema import quarantine_table
from reelmart.sources.landing import get_first_lines, number_lines, scan_folder
from reelmart.warehouse import Warehouse

# Required header columns, delimited by any one of the supported separators.
HEADER = ("id", "date", "title", "revenue", "theaters", "distributor")

REJECTED_LINES = quarantine_table(
    "rejected_lines",
    dict(file_name="string", line_no="bigint", reason="string", line_text="string"),
)

_REJECT_REASON_SQL = f"""
    CASE WHEN separator IS NULL THEN 'bad_header'
         WHEN array_size(fields) IS DISTINCT FROM {len(HEADER)} THEN 'bad_shape'
         WHEN id IS NULL AND id_text IS NOT NULL THEN 'bad_id'
         WHEN report_date IS NULL AND date_text IS NOT NULL THEN 'bad_date'
         WHEN revenue IS NULL AND revenue_text IS NOT NULL THEN 'bad_revenue'
         WHEN theaters IS NULL AND theaters_text IS NOT NULL THEN 'bad_theaters' END
"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line (``file_name``, ``line_no``, ``line_text``) into typed columns or a rejection ``reason``.

    Each file's separator is detected from its first line. That line stays in the result with the reason
    ``header``, so that header-only files still appear. Only rejects keep their raw text.
    """
    return _mark_headers(_parse(lines, lines.where("line_no = 1")))


def parse_files(scanned_lines: DataFrame) -> DataFrame:
    """Like ``parse_lines``, but for a landing folder scan. Lines are parsed during the scan and written once."""
    return _mark_headers(
        number_lines(_parse(scanned_lines, get_first_lines(scanned_lines)))
    )


def _mark_headers(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", F.expr("IF(line_no = 1, 'header', reason)"))


def _parse(lines: DataFrame, first_lines: DataFrame) -> DataFrame:
    headers = first_lines.where(
        F.col("line_text").isin(*(separator.join(HEADER) for separator in SEPARATORS))
    )
    separators = headers.selectExpr(
        "file_name", f"substr(line_text, {len(HEADER[0]) + 1}, 1) AS separator"
    )
    fields = split_fields(F.col("line_text"), F.col("separator"))
    raw_field_exprs = (
        f"nullif(get(fields, {position}), '') AS {name}_text"
        for position, name in enumerate(HEADER)
    )
    typed_columns = {
        "id": parse_uuid("id_text"),
        "report_date": parse_iso_day("date_text"),
        "title": F.col("title_text"),
        "revenue": parse_integer("revenue_text", "bigint", signed=True),
        "theaters": parse_integer("theaters_text", "int", signed=True),
        "distributor": F.col("distributor_text"),
    }
    return (
        lookup_join(
            lines, materialize_for_size_estimate(separators), "file_name", "left"
        )
        # Exploding a one-element array prevents downstream filters from re-evaluating the split for each field.
        .withColumn("fields", F.explode(F.array(fields)))
        .selectExpr("*", *raw_field_exprs)
        .withColumns(typed_columns)
        .withColumn("reason", F.expr(_REJECT_REASON_SQL))
        .selectExpr(
            *(name for name in lines.columns if name != "line_text"),
            "separator IS NOT NULL AS readable",
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            *REPORT_COLUMNS,
        )
    )


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines aligned to the staging schema."""
    return parsed.where("reason IS NULL").selectExpr(
        "file_name AS source_file", "line_no AS row_no", *REPORT_COLUMNS
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason != 'header'").select(*REJECTED_LINES.columns)


def build_line_checks(parsed: DataFrame) -> dict[str, DataFrame]:
    """Return the CSV line checks enforced in strict mode."""
    return {"CSV lines that cannot be staged": get_rejected_lines(parsed)}


def stage_files(warehouse: Warehouse, folder: str, strict: bool = False) -> DataFrame:
    """Overwrite the staging table with a folder's valid lines, quarantine the rest, and return the table.

    With ``strict``, any invalid line fails the load before staging is modified.
    """
    with short_lived_scratch():
        parsed = parse_files(scan_folder(warehouse.spark, folder))
        if strict:
            enforce_constraints(build_line_checks(parsed))
        staged, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.replace(STG_REVENUES, get_valid_lines(parsed)),
            lambda: warehouse.quarantine(REJECTED_LINES, get_rejected_lines(parsed)),
        )
    return staged
