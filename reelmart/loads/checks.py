"""Data quality checks: pre-load delivery validation, and post-load foreign key checks and control totals."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import PLACEHOLDERS, clean_name, split_list, title_key
from reelmart.model import MEMBER_LISTS, REPORT_ORDER
from reelmart.operators.constraints import (
    enforce_constraints,
    find_missing_values,
    find_orphan_rows,
)
from reelmart.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    prefilter_by_keys,
)
from reelmart.operators.reshape import union_all
from reelmart.runtime import materialize
from reelmart.schema import TableSpec
from reelmart.sources.tables import Table
from reelmart.star import StarSchema

REQUIRED_REPORT_COLUMNS = ("id", "report_date", "title", "revenue", "distributor")
REQUIRED_DOCUMENT_COLUMNS = ("title",)

# Dimension members with these names are placeholders for "unknown".
PURGED_NAMES = (*PLACEHOLDERS, "-")

ORPHAN_ROWS = TableSpec(
    "orphan_rows",
    dict(
        child_table="string",
        child_column="string",
        orphan_key="string",
        child_row="string",
    ),
)


def find_missing_required_values(reports: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row for each required value missing from a report or document."""
    missing_in_reports = find_missing_values(
        reports, REQUIRED_REPORT_COLUMNS
    ).selectExpr(
        "'revenue_reports' AS table_name", "row_no AS source_no", "column_name"
    )
    missing_in_documents = find_missing_values(
        documents, REQUIRED_DOCUMENT_COLUMNS
    ).selectExpr("'film_documents'", "doc_no", "column_name")
    return missing_in_reports.union(missing_in_documents).distinct()


def find_duplicate_revenue_ids(
    reports: DataFrame, existing_facts: DataFrame
) -> DataFrame:
    """Return ids duplicated in the delivery or already in the fact table. ``revenue_values > 1`` means a conflict."""
    staged = reports.where("id IS NOT NULL").selectExpr(
        "id AS revenue_id", "revenue", "row_no"
    )
    existing = prefilter_by_keys(
        existing_facts.select("revenue_id", "revenue"), staged, ["revenue_id"]
    )
    combined = union_all([staged, existing])
    id_stats = combined.groupBy("revenue_id").agg(
        F.expr("count(row_no) AS staged_rows"),
        F.expr("max(row_no IS NULL) AS is_stored"),
        F.expr("min(row_no) AS first_row_no"),
        F.expr("1 + int(min(revenue) < max(revenue)) AS extremes"),
    )
    duplicates = materialize(id_stats.where("staged_rows + int(is_stored) > 1"))
    # A distinct count over all ids would need two shuffles. Only these few ids can have more than two amounts.
    ids_to_count = materialize_for_size_estimate(
        duplicates.where("extremes = 2 AND staged_rows + int(is_stored) > 2").select(
            "revenue_id"
        )
    )
    exact_counts = (
        lookup_join(combined, ids_to_count, "revenue_id")
        .groupBy("revenue_id")
        .agg(F.expr("count(DISTINCT revenue) AS exact"))
    )
    return duplicates.join(exact_counts, "revenue_id", "left").selectExpr(
        "revenue_id",
        "staged_rows",
        "is_stored",
        "coalesce(exact, extremes, 0) AS revenue_values",
        "first_row_no",
    )


def find_duplicate_bridge_pairs(documents: DataFrame) -> DataFrame:
    """Return duplicate (title, member) pairs, checking all four multi-valued attributes in one scan."""
    items_by_attribute = F.create_map(
        *(
            expr
            for attribute in MEMBER_LISTS
            for expr in (F.lit(attribute.name), split_list(attribute.column))
        )
    )
    return (
        documents.where("title IS NOT NULL")
        .withColumn("title_key", title_key("title"))
        .select(
            "doc_no",
            "title_key",
            F.explode(items_by_attribute).alias("bridge_name", "pieces"),
        )
        .withColumn("piece", F.explode("pieces"))
        .groupBy("bridge_name", "title_key", clean_name("piece").alias("member_key"))
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count(DISTINCT doc_no) AS documents"),
        )
        .where("occurrences > 1")
    )


def build_delivery_checks(
    reports: DataFrame, documents: DataFrame, existing_facts: DataFrame
) -> dict[str, DataFrame]:
    """Return violations by check name. Strict loads fail on them; other loads quarantine or deduplicate them."""
    return {
        "missing required values": find_missing_required_values(reports, documents),
        "repeated revenue ids": find_duplicate_revenue_ids(reports, existing_facts),
        "repeated bridge pairs": find_duplicate_bridge_pairs(documents),
    }


class _ChildTable(NamedTuple):
    """A child table and the parent rows for each of its foreign keys. Each key is labelled by its last column."""

    name: str
    rows: DataFrame
    parents: dict[tuple[str, ...], DataFrame]

    def orphan_rows(self) -> DataFrame:
        return union_all(
            find_orphan_rows(self.rows, parent, key).selectExpr(
                f"'{self.name}' AS child_table",
                f"'{key[-1]}' AS child_column",
                f"to_json(struct({', '.join(key)})) AS orphan_key",
                "to_json(struct(*)) AS child_row",
            )
            for key, parent in self.parents.items()
        )

    def rows_checked(self) -> DataFrame:
        count_df = self.rows.selectExpr(
            f"'{self.name}' AS child_table", "count(*) AS rows_checked"
        )
        return count_df.withColumn(
            "child_column", F.explode(F.lit([key[-1] for key in self.parents]))
        )


def _get_child_tables(
    star: StarSchema, purged_names: Sequence[str]
) -> list[_ChildTable]:
    def exclude_purged(dimension: DataFrame, name_column: str) -> DataFrame:
        return dimension.where(~F.col(name_column).isin(*purged_names))

    film_fk = {("movie_id",): star.films}
    date_fk = {("date_id",): star.calendar}
    distributor_fk = {
        ("distribution_id",): exclude_purged(star.distributors, "distributor_name")
    }
    genre_fk = {("genre_id",): exclude_purged(star.genres, "genre_name")}
    person_fk = {
        ("credit_role", "person_id"): exclude_purged(star.people, "person_name")
    }
    return [
        _ChildTable("stored_revenue", star.facts, film_fk | date_fk | distributor_fk),
        _ChildTable("stored_film_genres", star.film_genres, film_fk | genre_fk),
        _ChildTable("stored_credits", star.credits, film_fk | person_fk),
    ]


def check_foreign_keys(
    star: StarSchema,
    orphan_table: Table,
    purged_names: Sequence[str] = PURGED_NAMES,
    strict: bool = False,
) -> DataFrame:
    """Count, per foreign key, the rows that would be orphans if the members in ``purged_names`` were deleted.

    Orphan rows are written to ``orphan_table``. With ``strict``, any orphan raises an error.
    """
    children = _get_child_tables(star, purged_names)
    orphans = orphan_table.replace(union_all(child.orphan_rows() for child in children))
    if strict:
        enforce_constraints({"rows without a parent": orphans})
    return (
        union_all([*(child.rows_checked() for child in children), orphans])
        .groupBy("child_table", "child_column")
        .agg(
            F.expr("max(rows_checked) AS rows_checked"),
            F.expr("count(orphan_key) AS orphan_rows"),
            F.expr("count(DISTINCT orphan_key) AS orphan_keys"),
        )
    )


def compute_control_totals(
    reports: DataFrame, new_facts: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return a staged delivery's report count and revenue for ``delivered``, ``loaded`` and each rejection reason.

    The ``unaccounted`` row is delivered minus loaded and rejected, and is zero when the load reconciles.
    """
    delivered = (
        reports.select(*REPORT_ORDER, "revenue")
        .distinct()
        .selectExpr("'delivered' AS outcome", "revenue")
    )
    processed = new_facts.selectExpr("'loaded'", "revenue").union(
        rejects.select("reason", "revenue")
    )
    totals = delivered.union(processed).groupBy("outcome")
    totals = materialize(
        totals.agg(
            F.expr("count(*) AS reports"),
            F.expr("coalesce(sum(revenue), 0) AS revenue"),
        )
    )
    balance_exprs = (
        f"coalesce(sum(IF(outcome = 'delivered', {name}, -{name})), 0)"
        for name in ("reports", "revenue")
    )
    return totals.union(totals.selectExpr("'unaccounted'", *balance_exprs))
