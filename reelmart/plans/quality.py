"""Data quality checks for deliveries and the stored warehouse. With ``strict``, a check raises on any violation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import documents, feed_quality, people, remakes, titles
from reelmart.loads import checks, dimensions, facts
from reelmart.model import DIM_MOVIES
from reelmart.operators.constraints import enforce_constraints
from reelmart.sources.snapshot import Snapshot
from reelmart.warehouse import Warehouse


def _report_violations(
    constraint_name: str, rows: DataFrame, strict: bool
) -> DataFrame:
    if strict:
        enforce_constraints({constraint_name: rows})
    return rows


def check_required_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find reports and documents with missing required values.

    Returns one row per missing value, identifying the feed, row and column. Only nulls count as missing.
    """
    data = Snapshot(spark, data_dir)
    return _report_violations(
        "missing required values",
        checks.find_missing_required_values(data.reports, data.documents),
        strict,
    )


def check_revenue_id_unique(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find duplicate ids across the feed and stored facts that would violate the fact table's primary key.

    ``revenue_values`` above 1 indicates a conflict that needs manual review rather than a harmless duplicate.
    """
    data = Snapshot(spark, data_dir)
    return _report_violations(
        "repeated revenue ids",
        checks.find_duplicate_revenue_ids(data.reports, data.facts),
        strict,
    )


def check_bridge_pairs_unique(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find duplicate (title, member) pairs that would violate a bridge table's primary key.

    Duplicates come from a name listed twice or a refetched film; the ``documents`` column distinguishes the two.
    """
    return _report_violations(
        "repeated bridge pairs",
        checks.find_duplicate_bridge_pairs(Snapshot(spark, data_dir).documents),
        strict,
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check each foreign key for rows that would be orphaned by purging placeholder members.

    Shows the impact of a purge, along with any existing orphans. Orphan rows are written to a separate table.
    """
    data = Snapshot(spark, data_dir)
    return checks.check_foreign_keys(
        data, Warehouse.scratch(spark).table(checks.ORPHAN_ROWS), strict=strict
    )


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every report that the fact load would reject, with its rejection reason.

    This dry run explains why warehouse totals are lower than reported totals. Films in the delivery's own
    documents are treated as already loaded.
    """
    data = Snapshot(spark, data_dir)
    rejects = facts.preview_rejects(
        data, facts.to_staging_schema(data.reports), data.documents
    )
    quarantined = Warehouse.scratch(spark).quarantine(facts.REJECTED_REPORTS, rejects)
    return quarantined.select("row_no", "id", "reason", "revenue")


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the documents' string columns for nulls, placeholders, distinct values and length.

    Gives an initial view of which attributes are complete enough to use.
    """
    return documents.profile_columns(Snapshot(spark, data_dir).documents)


def ambiguous_film_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple film rows, such as remakes and updated versions.

    Reports identify films only by title, so their revenue is attributed to the latest matching row. The result
    shows how much revenue depends on that assumption.
    """
    data = Snapshot(spark, data_dir)
    return titles.find_ambiguous_titles(data.reports, data.documents, data.films)


def resolve_remake_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the films, and use release dates to resolve reports whose title matches multiple films.

    The fact load assigns each report to the latest row for its title. ``reassigned`` flags cases where that
    attributes the original's revenue to a remake.
    """
    data = Snapshot(spark, data_dir)
    warehouse = data.copy([DIM_MOVIES])
    dimensions.load_films(warehouse, data.documents)
    return remakes.resolve_remakes(data.reports, warehouse.films)


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reported titles that have no film metadata by their unmatched revenue.

    Used to prioritize film API requests; ``ask_title`` is the spelling to use in the request.
    """
    data = Snapshot(spark, data_dir)
    return titles.enrichment_backlog(data.reports, data.documents, data.films)


def suggest_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known title, within an edit distance of two, for each unmatched reported title.

    Detects typos, which an API request would not resolve. Titles with no match in that distance get nulls.
    """
    data = Snapshot(spark, data_dir)
    return titles.suggest_matches(data.reports, data.documents, data.films)


def person_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map person names stored with and without periods to one canonical record.

    These duplicates appear separately in rankings. ``group_films`` counts films across all spelling variants.
    """
    return people.find_spelling_variants(Snapshot(spark, data_dir))


def reconcile_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each film's loaded revenue against the box office total in its document.

    An independent check on the feed. The result is ``agrees`` (within 5%), ``differs`` or ``no_facts``.
    """
    data = Snapshot(spark, data_dir)
    return documents.reconcile_box_office(data, data.documents)


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that describe the same film, even if its title or source key changed.

    Clusters are the connected components of documents linked by source key, or by title and year.
    Each cluster is identified by its lowest ``doc_no``.
    """
    return documents.cluster_documents_by_film(Snapshot(spark, data_dir).documents)


def distributor_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distributors reported or stored under multiple spellings, along with their canonical name.

    The dimension treats each spelling as a separate distributor, which splits market share.
    """
    data = Snapshot(spark, data_dir)
    return feed_quality.find_distributor_variants(data.reports, data.distributors)


def feed_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's reporting lag in days.

    Shows how long daily totals take to become reliable, and which distributors need follow-up.
    """
    return feed_quality.compute_timeliness(Snapshot(spark, data_dir).reports)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in a film's theatrical run with no loaded report, and estimate the missing revenue."""
    return feed_quality.reporting_gaps(Snapshot(spark, data_dir))


def suspect_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a film's revenue is an outlier relative to the surrounding days.

    Catches data entry errors that pass type checks but distort the rankings.
    """
    return feed_quality.suspect_takings(Snapshot(spark, data_dir))
