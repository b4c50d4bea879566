"""The main pipeline: stage a delivery, load the dimensions, then load the fact and bridge tables.

Every step appends only new rows and commits atomically, so the same call handles an initial
load, an incremental load and a restart after a failure.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmart import model
from reelmart.loads import (
    bridges,
    dimensions,
    extraction,
    facts,
    responses,
    revenue_files,
)
from reelmart.loads.checks import build_delivery_checks
from reelmart.operators.constraints import enforce_constraints
from reelmart.runtime import run_in_parallel, materialize, short_lived_scratch
from reelmart.schema import TableSpec
from reelmart.sources.landing import read_responses, scan_folder
from reelmart.sources.tables import Delivery
from reelmart.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLES = (
    revenue_files.REJECTED_LINES,
    responses.REJECTED_RESPONSES,
    dimensions.UNTITLED_DOCUMENTS,
    facts.REJECTED_REPORTS,
)
_DOCUMENT_TABLES = (model.STG_MOVIES, responses.REJECTED_RESPONSES)


@dataclass(frozen=True)
class BuildOptions:
    """Options for loading a delivery.

    ``delivery`` uniquely identifies the input batch. When set, a restart skips completed steps,
    and the delivery's facts can be rolled back later.
    ``strict`` fails on malformed lines, unknown document keys, missing values and duplicate keys before
    any table changes. ``forgiving_titles`` matches reports to films by normalised title key. ``lists`` are
    the multi-valued attributes to load. ``stop_after`` ends the run after the given stage.
    """

    delivery: str | None = None
    strict: bool = False
    forgiving_titles: bool = False
    lists: Sequence[model.MultiValuedAttribute] = model.MEMBER_LISTS
    stop_after: Literal["staging", "dimensions"] | None = None


class _Step(NamedTuple):
    run: Callable[[], Any]
    writes: Sequence[TableSpec]


def build_from_files(
    spark: SparkSession,
    csv_folder: str,
    responses_folder: str,
    warehouse_folder: str,
    options: BuildOptions = BuildOptions(),
) -> Warehouse:
    """Load landed revenue CSV files and film service responses into a new or existing warehouse."""
    warehouse = _open_warehouse(spark, warehouse_folder, options)
    raw_responses = read_responses(spark, responses_folder)
    if options.strict and not warehouse.has_loaded(model.STG_REVENUES):
        with short_lived_scratch():
            parsed = revenue_files.parse_files(scan_folder(spark, csv_folder))
            enforce_constraints(
                revenue_files.build_line_checks(parsed)
                | _build_checks(
                    warehouse, revenue_files.get_valid_lines(parsed), raw_responses
                )
            )
    stage_documents = _Step(
        partial(responses.stage_responses, warehouse, raw_responses), _DOCUMENT_TABLES
    )
    return _run_build(
        warehouse, [[_stage_reports(warehouse, csv_folder), stage_documents]], options
    )


def fetch_and_build(
    spark: SparkSession,
    csv_folder: str,
    response_source: extraction.ResponseSource,
    warehouse_folder: str,
    options: BuildOptions = BuildOptions(),
) -> Warehouse:
    """Stage revenue CSV files, fetch a response per staged title, and load both into a new or existing warehouse.

    Requests are persisted in ``title_requests``. Titles are read from staging, so a strict run that fails
    response validation has already overwritten the staged reports.
    """
    warehouse = _open_warehouse(spark, warehouse_folder, options)

    def fetch_and_stage_responses() -> None:
        reports = warehouse.read(model.STG_REVENUES)
        requests = extraction.title_requests(reports, order=model.REPORT_ORDER)
        raw_responses = response_source(
            warehouse.replace(extraction.TITLE_REQUESTS, requests)
        )
        if options.strict:
            enforce_constraints(_build_checks(warehouse, reports, raw_responses))
        responses.stage_responses(warehouse, raw_responses)

    staging_groups = [
        [_stage_reports(warehouse, csv_folder, options.strict)],
        [_Step(fetch_and_stage_responses, _DOCUMENT_TABLES)],
    ]
    return _run_build(warehouse, staging_groups, options)


def load_staged(
    spark: SparkSession, warehouse_folder: str, options: BuildOptions = BuildOptions()
) -> Warehouse:
    """Load the current contents of the staging tables, such as reports ingested by the CSV stream."""
    return _run_build(_open_warehouse(spark, warehouse_folder, options), [], options)


def build_from_feeds(
    reports: DataFrame,
    documents: DataFrame,
    warehouse_folder: str,
    options: BuildOptions = BuildOptions(),
) -> Warehouse:
    """Load typed reports and parsed documents into a new or existing warehouse."""
    warehouse = _open_warehouse(reports.sparkSession, warehouse_folder, options)
    if options.strict and not warehouse.has_loaded(model.STG_REVENUES):
        with short_lived_scratch():
            enforce_constraints(
                build_delivery_checks(reports, documents, warehouse.facts)
            )
    staging_dfs = {
        model.STG_REVENUES: facts.to_staging_schema(reports),
        model.STG_MOVIES: responses.convert_documents_to_staging(documents),
    }
    staging_steps = [
        _Step(partial(warehouse.replace, spec, df), [spec])
        for spec, df in staging_dfs.items()
    ]
    return _run_build(warehouse, [staging_steps], options)


def _open_warehouse(
    spark: SparkSession, folder: str, options: BuildOptions
) -> Warehouse:
    return Warehouse(spark, folder).for_delivery(
        Delivery(options.delivery) if options.delivery else None
    )


def _stage_reports(
    warehouse: Warehouse, csv_folder: str, strict: bool = False
) -> _Step:
    stage = partial(revenue_files.stage_files, warehouse, csv_folder, strict)
    return _Step(stage, [model.STG_REVENUES, revenue_files.REJECTED_LINES])


def _build_checks(
    warehouse: Warehouse, reports: DataFrame, raw_responses: DataFrame
) -> dict[str, DataFrame]:
    parsed_responses = materialize(responses.parse_responses(raw_responses))
    documents = responses.convert_staging_to_documents(
        responses.get_accepted_documents(parsed_responses)
    )
    return responses.build_drift_checks(
        responses.detect_key_drift(raw_responses)
    ) | build_delivery_checks(reports, documents, warehouse.facts)


def _run_build(
    warehouse: Warehouse,
    staging_groups: Sequence[Sequence[_Step]],
    options: BuildOptions,
) -> Warehouse:
    """Run ``staging_groups`` in order, then the warehouse loads. Steps within a group run in parallel."""
    warehouse.create_tables()
    for steps in staging_groups:
        _run_pending_steps(warehouse, steps)
    if options.stop_after != "staging":
        reports = warehouse.read(model.STG_REVENUES)
        documents = responses.convert_staging_to_documents(
            warehouse.read(model.STG_MOVIES)
        )
        _run_pending_steps(
            warehouse, _build_dimension_steps(warehouse, reports, documents, options)
        )
        if options.stop_after != "dimensions":
            _run_pending_steps(
                warehouse,
                _build_fact_and_bridge_steps(warehouse, reports, documents, options),
            )
    return warehouse.for_delivery(None)


def _build_dimension_steps(
    warehouse: Warehouse,
    reports: DataFrame,
    documents: DataFrame,
    options: BuildOptions,
) -> list[_Step]:
    return [
        _Step(partial(dimensions.load_calendar, warehouse), [model.DIM_DATE]),
        _Step(
            partial(dimensions.load_distributors, warehouse, reports),
            [model.DIM_DISTRIBUTION],
        ),
        _Step(
            partial(dimensions.load_films, warehouse, documents),
            [model.DIM_MOVIES, dimensions.UNTITLED_DOCUMENTS],
        ),
        *(
            _Step(
                partial(dimensions.load_members, warehouse, documents, attribute),
                [attribute.dimension],
            )
            for attribute in options.lists
        ),
    ]


def _build_fact_and_bridge_steps(
    warehouse: Warehouse,
    reports: DataFrame,
    documents: DataFrame,
    options: BuildOptions,
) -> list[_Step]:
    load_facts = partial(facts.load_facts, warehouse, reports, options.forgiving_titles)
    return [
        _Step(load_facts, [model.FACT_REVENUE, facts.REJECTED_REPORTS]),
        *(
            _Step(
                partial(bridges.load_bridge, warehouse, documents, attribute),
                [attribute.bridge],
            )
            for attribute in options.lists
        ),
    ]


def _run_pending_steps(warehouse: Warehouse, steps: Sequence[_Step]) -> None:
    pending_steps = [step for step in steps if not warehouse.has_loaded(*step.writes)]
    for step in steps:
        log.info(
            "%s: %s",
            step.writes[0].name,
            "loading" if step in pending_steps else "already holds this delivery",
        )
    with short_lived_scratch():
        run_in_parallel(warehouse.spark, *(step.run for step in pending_steps))
