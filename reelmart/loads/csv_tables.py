"""Load CSV files of unknown dialect into any table, mapping fields to columns by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.csv_fields import SEPARATORS, split_fields
from reelmart.functions.values import (
    DATE_FORMATS,
    parse_date,
    parse_integer,
    parse_uuid,
)
from reelmart.loads.revenue_files import REJECTED_LINES
from reelmart.model import REPORT_ORDER
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.runtime import run_in_parallel, short_lived_scratch
from reelmart.schema import TableSpec
from reelmart.sources.landing import number_lines, scan_folder
from reelmart.warehouse import Warehouse

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def load_by_position(warehouse: Warehouse, folder: str, spec: TableSpec) -> DataFrame:
    """Overwrite a table with the rows parsed from all files in ``folder``, and return it.

    Fields map to columns by position, regardless of header names; empty fields become null. If the table has
    ``source_file`` and ``row_no`` columns, they are populated from the file name and line number instead.
    The first line is treated as a header unless it parses as data. Other malformed lines are quarantined.
    The table is left unchanged if the new rows violate a constraint or would orphan rows in another table.
    """
    columns = [name for name in spec.columns if name not in REPORT_ORDER]
    lineage_mapping = dict(zip(REPORT_ORDER, ("file_name", "line_no")))
    lineage_columns = (
        F.col(source).alias(name)
        for name, source in lineage_mapping.items()
        if name in spec.stored.columns
    )

    def validate_replacement(df: DataFrame) -> None:
        warehouse.validate(spec, df, beside=spec.empty(warehouse.spark))
        warehouse.validate_removal(spec, warehouse.read(spec), df)

    with short_lived_scratch():
        lines = scan_folder(warehouse.spark, folder)
        dialects = materialize_for_size_estimate(
            detect_dialects(lines, [spec.columns[name] for name in columns])
        )
        parsed = number_lines(
            _parse_lines(lookup_join(lines, dialects, "file_name"), spec, columns)
        )
        valid_rows = parsed.where("reason IS NULL").select("record.*", *lineage_columns)
        rejected_lines = parsed.where("reason IS NOT NULL AND line_no != 1").select(
            *REJECTED_LINES.columns
        )
        loaded_rows, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.table(spec).replace(
                valid_rows, warehouse.delivery, validate_replacement
            ),
            lambda: warehouse.quarantine(REJECTED_LINES, rejected_lines),
        )
    return loaded_rows


def detect_dialects(lines: DataFrame, column_types: list[str]) -> DataFrame:
    """Infer each file's ``separator`` and ``day_order`` from all its lines. Ties go to the first candidate listed.

    Picks the separator that splits the most lines into ``len(column_types)`` fields, and the date format
    that parses the most date fields in those lines.
    """
    candidates = lines.select(
        "file_name",
        "line_text",
        F.posexplode(F.lit(list(SEPARATORS))).alias("choice", "separator"),
    )
    fields = F.when(
        F.col("line_text").contains(F.col("separator")) | F.lit(len(column_types) == 1),
        _split_line_fields(),
    )
    field_count_matches = F.array_size("fields") == len(column_types)
    date_fields = [
        F.get("fields", position)
        for position, data_type in enumerate(column_types)
        if data_type == "date"
    ]

    def score_date_format(index: int, day_order: str) -> Column:
        valid_date_count = sum(
            (
                F.count(F.when(field_count_matches, parse_date(text, day_order)))
                for text in date_fields
            ),
            F.lit(0),
        )
        return F.struct(
            valid_date_count.alias("days"),
            F.lit(-index).alias("priority"),
            F.lit(day_order).alias("day_order"),
        )

    scores = (
        candidates.withColumn("fields", F.explode(F.array(fields)))
        .groupBy("file_name", "choice", "separator")
        .agg(
            F.count_if(field_count_matches).alias("lines"),
            F.greatest(
                *(score_date_format(*option) for option in enumerate(DATE_FORMATS))
            ).day_order.alias("day_order"),
        )
    )
    best_dialect = F.max(
        F.struct("lines", -F.col("choice"), "separator", "day_order")
    ).alias("best")
    return (
        scores.groupBy("file_name")
        .agg(best_dialect)
        .select("file_name", "best.separator", "best.day_order")
    )


def _split_line_fields() -> Column:
    return split_fields(F.col("line_text"), F.col("separator"))


def _parse_lines(lines: DataFrame, spec: TableSpec, columns: list[str]) -> DataFrame:
    """Parse each line into a typed ``record``. Only rejected lines get a ``reason`` and keep their raw text."""
    raw_fields = {
        name: F.nullif(F.get("fields", position), F.lit(""))
        for position, name in enumerate(columns)
    }
    reason = F.when(~F.array_size("fields").eqNullSafe(len(columns)), "bad_shape")
    for name, text in raw_fields.items():
        reason = reason.when(
            F.col("record")[name].isNull() & text.isNotNull(), f"bad_{name}"
        )
    return (
        lines.withColumn("fields", F.explode(F.array(_split_line_fields())))
        .withColumn(
            "record",
            F.struct(
                *(
                    _cast_field(text, spec, name).alias(name)
                    for name, text in raw_fields.items()
                )
            ),
        )
        .withColumn("reason", reason)
        .withColumn("line_text", F.expr("IF(reason IS NULL, NULL, line_text)"))
        .drop("fields", "separator", "day_order")
    )


def _cast_field(text: Column, spec: TableSpec, column_name: str) -> Column:
    data_type = spec.columns[column_name]
    if column_name in spec.uuids:
        return parse_uuid(text)
    if data_type == "date":
        return F.coalesce(
            *(
                F.when(F.col("day_order") == day_order, parse_date(text, day_order))
                for day_order in DATE_FORMATS
            )
        )
    return (
        parse_integer(text, data_type, signed=True)
        if data_type in INTEGER_TYPES
        else text.try_cast(data_type)
    )
