"""Dimension loads: find new members and assign sequential surrogate keys after the current maximum."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.days import FIRST_DAY, LAST_DAY, calendar
from reelmart.functions.text import clean_name, split_list, trim_spaces, without_dots
from reelmart.model import (
    DIM_DATE,
    DIM_DISTRIBUTION,
    DIM_MOVIES,
    FILM_ATTRIBUTES,
    MultiValuedAttribute,
)
from reelmart.operators.joins import prefilter_by_keys
from reelmart.operators.ordering import add_row_numbers
from reelmart.operators.reshape import union_all
from reelmart.runtime import run_in_parallel
from reelmart.schema import TableSpec, quarantine_table
from reelmart.warehouse import Warehouse

UNTITLED_DOCUMENTS = quarantine_table(
    "untitled_documents",
    dict(doc_no="bigint", **dict.fromkeys(FILM_ATTRIBUTES, "string")),
)


def find_new_members(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``candidates`` that are not in ``existing``, using null-safe equality.

    Uses a single aggregation over both sides: ``subtract`` would join before deduplicating, sending
    every row of a skewed key to one task.
    """
    columns = candidates.columns
    prefiltered = prefilter_by_keys(existing.select(*columns), candidates, columns)
    combined = candidates.selectExpr("*", "false AS _stored").union(
        prefiltered.selectExpr("*", "true")
    )
    return (
        combined.groupBy(*columns)
        .agg(F.expr("max(_stored) AS _stored"))
        .where("NOT _stored")
        .drop("_stored")
    )


def assign_surrogate_keys(
    members: DataFrame, existing: DataFrame, key_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign ``members`` sequential keys after the maximum in ``existing``, in code point order with nulls last."""
    max_key_row = existing.select(key_column).orderBy(F.desc(key_column)).first()
    return add_row_numbers(
        members,
        [F.asc_nulls_last(name) for name in order_by],
        key_column,
        max_key_row[0] + 1 if max_key_row else 1,
    )


def append_members(
    warehouse: Warehouse, dimension: TableSpec, candidates: DataFrame
) -> DataFrame:
    """Append the ``candidates`` not yet in the dimension, and return them with their surrogate keys."""
    new_members = find_new_members(candidates, warehouse.read(dimension))
    keyed_members = assign_surrogate_keys(
        new_members,
        warehouse.keys_given(dimension),
        dimension.key[0],
        candidates.columns,
    )
    return warehouse.append(dimension, keyed_members)


def load_distributors(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    distributor_names = reports.where("distributor IS NOT NULL").selectExpr(
        "distributor AS distributor_name"
    )
    return append_members(warehouse, DIM_DISTRIBUTION, distributor_names)


def extract_film_rows(documents: DataFrame) -> DataFrame:
    """Return a film dimension row for each document that has a title."""
    return (
        documents.where("title IS NOT NULL")
        .withColumn("title", without_dots("title"))
        .select(*FILM_ATTRIBUTES)
    )


def load_films(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Append new films and new versions of existing films. Documents without a title are quarantined."""
    untitled = documents.where("title IS NULL").select(*UNTITLED_DOCUMENTS.columns)
    appended, _ = run_in_parallel(
        warehouse.spark,
        lambda: append_members(warehouse, DIM_MOVIES, extract_film_rows(documents)),
        lambda: warehouse.quarantine(UNTITLED_DOCUMENTS, untitled),
    )
    return appended


def explode_list_members(
    documents: DataFrame, members: MultiValuedAttribute
) -> DataFrame:
    """Explode a multi-valued attribute into one row per item, with the cleaned value in ``members.name_column``."""
    name_column = members.name_column
    exploded = documents.withColumn(
        name_column, F.explode(split_list(members.column, members.separator))
    )
    exploded = exploded.withColumn(
        name_column,
        clean_name(name_column) if members.drop_dots else trim_spaces(name_column),
    )
    return (
        exploded.where(~F.col(name_column).isin(*members.placeholders))
        if members.placeholders
        else exploded
    )


def load_members(
    warehouse: Warehouse, documents: DataFrame, members: MultiValuedAttribute
) -> DataFrame:
    return append_members(
        warehouse,
        members.dimension,
        explode_list_members(documents, members).select(members.name_column),
    )


def load_member_lists(
    warehouse: Warehouse, documents: DataFrame, lists: Sequence[MultiValuedAttribute]
) -> list[DataFrame]:
    """Load the dimensions of several multi-valued attributes in parallel, and return the rows appended to each."""
    return run_in_parallel(
        warehouse.spark,
        *(
            partial(load_members, warehouse, documents, attribute)
            for attribute in lists
        ),
    )


def load_members_by_year(
    warehouse: Warehouse, documents: DataFrame, members: MultiValuedAttribute
) -> DataFrame:
    """Backfill a dimension with one load per year of ``fetched_at``. Return the appended rows with ``load_year``."""
    years = [
        year for (year,) in documents.select(F.year("fetched_at")).distinct().collect()
    ]
    appended_dfs = [
        members.dimension.empty(warehouse.spark).withColumn("load_year", F.lit(0))
    ]
    for year in sorted(years):
        year_start = f"TIMESTAMP_NTZ'{year:04}-01-01'"
        year_end = f"TIMESTAMP_NTZ'{year:04}-12-31 23:59:59.999999'"
        year_documents = documents.where(
            f"fetched_at BETWEEN {year_start} AND {year_end}"
        )
        appended_dfs.append(
            load_members(warehouse, year_documents, members).withColumn(
                "load_year", F.lit(year)
            )
        )
    return union_all(appended_dfs)


def load_calendar(
    warehouse: Warehouse, first: date = FIRST_DAY, last: date = LAST_DAY
) -> None:
    """Populate the date dimension if it is empty. Use ``extend_calendar`` to extend an existing date range."""
    if warehouse.calendar.isEmpty():
        warehouse.replace(DIM_DATE, calendar(warehouse.spark, first, last))


def load_fact_dimensions(
    warehouse: Warehouse, reports: DataFrame, documents: DataFrame
) -> None:
    """Load the three dimensions referenced by the fact table."""
    run_in_parallel(
        warehouse.spark,
        partial(load_calendar, warehouse),
        partial(load_distributors, warehouse, reports),
        partial(load_films, warehouse, documents),
    )


def extend_calendar(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Extend the date dimension to a contiguous range covering every report date, and return the appended rows."""
    existing = warehouse.calendar
    dates = existing.select("full_date").union(reports.select("report_date"))
    min_date, max_date = dates.selectExpr("min(full_date)", "max(full_date)").first()
    if min_date is None:
        return existing
    return warehouse.append(
        DIM_DATE,
        calendar(warehouse.spark, min_date, max_date).join(
            existing, "date_id", "left_anti"
        ),
    )
