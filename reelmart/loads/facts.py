"""Fact load: look up dimension keys, deduplicate reports by id, and quarantine the rejected reports."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import title_key
from reelmart.loads.dimensions import extract_film_rows
from reelmart.model import FACT_REVENUE, REPORT_ORDER, STG_REVENUES
from reelmart.operators.joins import (
    find_hot_keys,
    lookup_join,
    materialize_for_size_estimate,
    prefilter_by_keys,
    salted_join,
    split_singleton_keys,
    anti_join_aggregated,
)
from reelmart.operators.ordering import first_per_key, mark_first_per_key
from reelmart.runtime import run_in_parallel, materialize, short_lived_scratch
from reelmart.schema import quarantine_table
from reelmart.sources.tables import ROW_LOCATION_COLUMN
from reelmart.star import StarSchema
from reelmart.warehouse import Warehouse

REJECTED_REPORTS = quarantine_table(
    "rejected_reports", dict(**STG_REVENUES.columns, reason="string")
)

# Row-level validation error, independent of other reports; null if the report is valid.
_VALIDATION_ERROR_SQL = """
    CASE WHEN id IS NULL THEN 'no_id'
         WHEN revenue IS NULL THEN 'no_revenue'
         WHEN date_id IS NULL THEN 'no_date'
         WHEN distribution_id IS NULL THEN 'no_distributor'
         WHEN movie_id IS NULL THEN 'no_film' END
"""
_REJECTION_REASON_SQL = """
    CASE WHEN is_stored AND id IS NOT NULL THEN 'already_stored'
         WHEN defect IS NOT NULL THEN defect
         WHEN NOT is_first THEN 'repeated_id' END
"""
# Rejections that a late-arriving film or an extended calendar can resolve.
RECOVERABLE_REASONS = ("no_film", "no_date")
# Rejections caused by another report with the same id.
DUPLICATE_REASONS = ("already_stored", "repeated_id")


class DimensionLookups(NamedTuple):
    """Dimension key lookups for ``report_date``, ``distributor`` and ``title``, with one row per value."""

    days: DataFrame
    distributors: DataFrame
    films: DataFrame

    @classmethod
    def of(cls, star: StarSchema) -> DimensionLookups:
        """Build lookups from the current dimensions, using the latest key for duplicate names or titles."""
        distributors = star.distributors.groupBy(
            F.expr("distributor_name AS distributor")
        )
        return cls(
            star.calendar.selectExpr("full_date AS report_date", "date_id"),
            distributors.agg(F.expr("max(distribution_id) AS distribution_id")),
            star.films.groupBy("title").agg(F.expr("max(movie_id) AS movie_id")),
        )

    def forgiving(self, reports: DataFrame) -> DimensionLookups:
        """Return lookups that match the titles in ``reports`` ignoring dots, surrounding spaces and case."""
        titles = (
            reports.select("title")
            .distinct()
            .withColumn("title_key", title_key("title"))
        )
        latest_films = self.films.groupBy(title_key("title").alias("title_key")).agg(
            F.expr("max(movie_id) AS movie_id")
        )
        return self._replace(
            films=materialize_for_size_estimate(
                titles.join(latest_films, "title_key").drop("title_key")
            )
        )

    def resolve(
        self, reports: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Add the three dimension keys (null if unmatched) and any validation error as ``defect``.

        ``keys_from`` is a superset of ``reports`` that is cheaper to scan for skewed titles and distributors.
        """
        keys_from = reports if keys_from is None else keys_from
        resolved = lookup_join(reports, self.days, "report_date", "left")
        resolved = lookup_join(
            resolved, self.distributors, "distributor", "left", keys_from
        )
        resolved = lookup_join(resolved, self.films, "title", "left", keys_from)
        return resolved.withColumn("defect", F.expr(_VALIDATION_ERROR_SQL))


def to_staging_schema(reports: DataFrame) -> DataFrame:
    """Convert typed feed reports, which have row numbers but no source file, to the staging schema."""
    return reports.withColumn("source_file", F.lit("")).select(*STG_REVENUES.columns)


def validate_reports(
    reports: DataFrame, lookups: DimensionLookups, stored_facts: DataFrame
) -> DataFrame:
    """Add dimension keys and a rejection ``reason`` (null if accepted) to staged or quarantined reports.

    The first valid report for each id not yet stored is accepted. Exact duplicate rows count once.
    A single shuffle by id covers both deduplication and the join to the stored ids.
    In a large delivery, reports whose id is unique and not yet stored skip that shuffle.
    ``is_loaded`` flags the source report of a stored fact, identified by its ``report_hash``.
    """
    order_columns = [
        name for name in ("load_no", *REPORT_ORDER) if name in reports.columns
    ]
    stored_hash_sql = (
        "report_hash" if "report_hash" in stored_facts.columns else "bigint(NULL)"
    )
    stored_ids = stored_facts.selectExpr(
        "revenue_id", "true AS is_stored", f"{stored_hash_sql} AS made_from"
    )
    # Reports with a null id are rejected in any partition, so distribute them by row number to avoid skew.
    keyed_reports = reports.selectExpr(
        "*", "coalesce(id, string(row_no)) AS revenue_id"
    )
    key_columns = ["revenue_id"]
    singletons, possible_duplicates, stored_ids = split_singleton_keys(
        keyed_reports, stored_ids, key_columns
    )
    hot_keys = find_hot_keys(possible_duplicates, key_columns)
    resolved = (
        lookups.resolve(possible_duplicates)
        .drop("id")
        .selectExpr("*", "defect IS NOT NULL AS is_defective")
    )
    flagged = mark_first_per_key(
        resolved, key_columns, ["is_defective", *order_columns], hot_keys
    )
    joined = salted_join(flagged, stored_ids, key_columns, hot_keys, "left")
    if singletons is not None:
        resolved_singletons = (
            lookups.resolve(singletons, keys_from=reports)
            .drop("id")
            .withColumn("is_first", F.lit(True))
        )
        joined = joined.unionByName(resolved_singletons, allowMissingColumns=True)
    report_hash_sql = f"xxhash64({', '.join(STG_REVENUES.columns)})"
    return joined.withColumn(
        "id", F.expr("IF(defect = 'no_id', NULL, revenue_id)")
    ).selectExpr(
        *reports.columns,
        f"{_REJECTION_REASON_SQL} AS reason",
        *(parent.key[0] for parent in FACT_REVENUE.parents),
        f"{report_hash_sql} AS report_hash",
        f"made_from <=> {report_hash_sql} AS is_loaded",
    )


def accepted(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the accepted reports as new fact rows."""
    return (
        validated.where("reason IS NULL")
        .withColumnRenamed("id", "revenue_id")
        .select(*FACT_REVENUE.columns, *extra_columns)
    )


def get_rejected_reports(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected reports, excluding those already loaded as facts."""
    return validated.where("reason IS NOT NULL AND NOT is_loaded").select(
        *REJECTED_REPORTS.columns, *extra_columns
    )


def load_facts(
    warehouse: Warehouse, reports: DataFrame, forgiving_titles: bool = False
) -> DataFrame:
    """Append accepted staged reports to the fact table, quarantine the rest, and return all validation results.

    The dimensions must be loaded already. Titles match exactly unless ``forgiving_titles`` is set.
    The film dimension strips dots, so titles containing a dot never match exactly.
    """
    lookups = _get_key_tables(warehouse, reports, forgiving_titles)
    return write_facts_and_rejects(
        warehouse, validate_reports(reports, lookups, get_stored_fact_ids(warehouse))
    )


def get_stored_fact_ids(warehouse: Warehouse) -> DataFrame:
    """Return the stored ids, with ``report_hash`` set for facts that may come from the current delivery."""
    facts = warehouse.table(FACT_REVENUE).read(audit=True)
    maybe_current_delivery = (
        F.col("delivery") == warehouse.delivery_name
        if warehouse.delivery
        else F.lit(True)
    )
    return facts.select(
        "revenue_id",
        F.when(maybe_current_delivery, F.col("report_hash")).alias("report_hash"),
    )


def write_facts_and_rejects(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Append new facts and quarantine rejects. If either write fails, revalidate and rerun to complete the load."""
    validated = materialize(validated)
    new_facts = accepted(
        validated.withColumn("delivery", warehouse.delivery_name), *FACT_REVENUE.audit
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(FACT_REVENUE, new_facts, keys_are_new=True),
        lambda: warehouse.quarantine(REJECTED_REPORTS, get_rejected_reports(validated)),
    )
    return validated


def retry_quarantine(
    warehouse: Warehouse,
    forgiving_titles: bool = False,
    reasons: Collection[str] = RECOVERABLE_REASONS,
) -> DataFrame:
    """Load quarantined reports whose film or date is now available, and return the new facts.

    Staging holds only one delivery, so reports for late-arriving films would otherwise be lost.
    Reports that share an id are deduplicated by earliest delivery, then by position in that delivery.
    """
    is_retryable = F.col("reason").isin(*reasons)
    with short_lived_scratch():
        retryable = warehouse.table(REJECTED_REPORTS).located().where(is_retryable)
        validated = _revalidate_quarantined(
            warehouse, retryable, get_stored_fact_ids(warehouse), forgiving_titles
        )
        # Write facts first, so a failure between the writes leaves a report in both tables instead of losing it.
        recovered = warehouse.append(
            FACT_REVENUE, accepted(validated, *FACT_REVENUE.audit), keys_are_new=True
        )
        warehouse.swap(
            REJECTED_REPORTS,
            retryable,
            get_rejected_reports(validated, *REJECTED_REPORTS.audit),
            chosen_by=is_retryable,
        )
    return recovered


def roll_back_delivery(
    warehouse: Warehouse, delivery_name: str, forgiving_titles: bool = False
) -> DataFrame:
    """Delete a delivery's facts and load the reports that were quarantined as their duplicates.

    The fact table changes in a single write; dimensions are unchanged. The delivery's own rejects get the
    reason ``withdrawn`` so that retries skip them. Returns one row per deleted fact, with ``change_kind``
    (``replaced`` or ``removed``) and the row number and revenue of the old report and any replacement.
    """
    is_withdrawn = F.col("delivery").eqNullSafe(delivery_name)
    quarantine = warehouse.table(REJECTED_REPORTS)
    needs_withdrawal = is_withdrawn & (F.col("reason") != "withdrawn")
    delivery_rejects = quarantine.located().where(needs_withdrawal)
    warehouse.swap(
        REJECTED_REPORTS,
        delivery_rejects,
        delivery_rejects.drop(ROW_LOCATION_COLUMN).withColumn(
            "reason", F.lit("withdrawn")
        ),
        chosen_by=needs_withdrawal,
    )

    deleted_facts = materialize(
        warehouse.table(FACT_REVENUE).located().where(is_withdrawn)
    )
    duplicates = quarantine.located().where(F.col("reason").isin(*DUPLICATE_REASONS))
    candidates = materialize_for_size_estimate(
        lookup_join(
            duplicates, deleted_facts.selectExpr("revenue_id AS id"), "id", "left_semi"
        )
    )
    validated = _revalidate_quarantined(
        warehouse, candidates, FACT_REVENUE.empty(warehouse.spark), forgiving_titles
    )
    replacements = accepted(validated, *FACT_REVENUE.audit)
    warehouse.swap(FACT_REVENUE, deleted_facts, replacements, chosen_by=is_withdrawn)
    warehouse.swap(
        REJECTED_REPORTS,
        candidates,
        get_rejected_reports(validated, *REJECTED_REPORTS.audit),
    )

    new_values = replacements.selectExpr(
        "revenue_id", "row_no AS new_row_no", "revenue AS new_revenue"
    )
    change_kind_sql = "IF(new_revenue IS NULL, 'removed', 'replaced') AS change_kind"
    return deleted_facts.join(new_values, "revenue_id", "left").selectExpr(
        "revenue_id",
        change_kind_sql,
        "row_no AS old_row_no",
        "revenue AS old_revenue",
        "new_row_no",
        "new_revenue",
    )


def _get_key_tables(
    star: StarSchema, reports: DataFrame, forgiving_titles: bool
) -> DimensionLookups:
    return (
        DimensionLookups.of(star).forgiving(reports)
        if forgiving_titles
        else DimensionLookups.of(star)
    )


def _revalidate_quarantined(
    star: StarSchema,
    quarantined: DataFrame,
    stored_facts: DataFrame,
    forgiving_titles: bool,
) -> DataFrame:
    reports = quarantined.drop("reason", ROW_LOCATION_COLUMN)
    return materialize(
        validate_reports(
            reports, _get_key_tables(star, reports, forgiving_titles), stored_facts
        )
    )


def preview_facts(star: StarSchema, reports: DataFrame) -> DataFrame:
    """Return the facts that the staged reports would add, assuming unchanged dimensions."""
    valid_reports = (
        DimensionLookups.of(star)
        .resolve(reports)
        .where("defect IS NULL")
        .withColumnRenamed("id", "revenue_id")
    )
    deduplicated = first_per_key(
        valid_reports.select(*FACT_REVENUE.columns, *REPORT_ORDER),
        ["revenue_id"],
        REPORT_ORDER,
    )
    stored_ids = prefilter_by_keys(
        star.facts.select("revenue_id"),
        reports.selectExpr("id AS revenue_id"),
        ["revenue_id"],
    )
    return anti_join_aggregated(deduplicated, stored_ids, "revenue_id").drop(
        *REPORT_ORDER
    )


def preview_rejects(
    star: StarSchema, reports: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the staged reports that would be rejected after loading the delivery's new films and distributors."""
    titles = star.films.select("title").union(
        extract_film_rows(documents).select("title")
    )
    lookups = DimensionLookups(
        star.calendar.selectExpr("full_date AS report_date", "date_id"),
        materialize_for_size_estimate(
            reports.select("distributor").distinct()
        ).withColumn("distribution_id", F.lit(0)),
        titles.distinct().withColumn("movie_id", F.lit(0)),
    )
    return get_rejected_reports(validate_reports(reports, lookups, star.facts))
