"""Merge loads that modify stored rows: revenue corrections, current film attributes and current genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.documents import join_latest_document
from reelmart.functions.text import is_placeholder, without_dots
from reelmart.loads.dimensions import (
    explode_list_members,
    load_members,
    assign_surrogate_keys,
)
from reelmart.loads.facts import DimensionLookups
from reelmart.model import DIM_MOVIES, FACT_REVENUE, GENRES, MultiValuedAttribute
from reelmart.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    prefilter_by_keys,
    anti_join_aggregated,
)
from reelmart.operators.ordering import last_per_key
from reelmart.operators.reshape import union_all
from reelmart.runtime import materialize
from reelmart.schema import TableSpec
from reelmart.sources.tables import ROW_LOCATION_COLUMN
from reelmart.warehouse import Warehouse

FILM_IDENTITY = ("title", "release_year")
CHANGING_ATTRIBUTES = ("rated", "released", "runtime")


def apply_merge_changes(
    warehouse: Warehouse, spec: TableSpec, changes: DataFrame
) -> DataFrame:
    """Apply rows marked ``inserted``, ``updated`` or ``deleted`` in ``merge_action`` in a single write.

    Inserts are appended, only files containing a changed row are rewritten, and an empty change set skips
    the write. Updated rows keep their audit columns. Returns the changes.
    """
    changes = materialize(changes.select(*spec.columns, "merge_action"))
    actions = {
        action for (action,) in changes.select("merge_action").distinct().collect()
    }
    inserts = changes.where("merge_action = 'inserted'").drop("merge_action")
    if actions == {"inserted"}:
        warehouse.append(spec, inserts)
    elif actions:
        if "inserted" in actions:
            warehouse.validate(spec, inserts, beside=warehouse.read(spec))
        key_columns = list(spec.key)
        updates_and_deletes = changes.where("merge_action != 'inserted'")
        stored_rows = prefilter_by_keys(
            warehouse.table(spec)
            .located()
            .select(*key_columns, *spec.audit, ROW_LOCATION_COLUMN),
            updates_and_deletes,
            key_columns,
        )
        matched_rows = materialize(
            stored_rows.join(updates_and_deletes, key_columns, "left_semi")
        )
        updates = (
            changes.where("merge_action = 'updated'")
            .join(matched_rows, key_columns)
            .select(*spec.stored.columns)
        )
        warehouse.swap(spec, matched_rows, union_all([updates, inserts]))
    return changes


def with_merge_actions(
    warehouse: Warehouse, spec: TableSpec, changes: DataFrame
) -> DataFrame:
    """Return the full table with each row's ``merge_action``, defaulting to ``unchanged``."""
    joined = warehouse.read(spec).join(
        changes.select(*spec.key, "merge_action"), list(spec.key), "left"
    )
    return joined.fillna({"merge_action": "unchanged"})


def merge_revenue_corrections(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Upsert revenue and theaters from the last report per id. Inserts require all dimension keys to resolve."""
    foreign_keys = ("movie_id", "date_id", "distribution_id")
    resolved = DimensionLookups.of(warehouse).resolve(
        reports.where("id IS NOT NULL AND revenue IS NOT NULL")
    )
    corrections = resolved.selectExpr(
        "id",
        "row_no",
        *foreign_keys,
        "revenue",
        "theaters",
        "defect IS NULL AS is_sound",
    )
    stored_facts = prefilter_by_keys(
        warehouse.facts.withColumnRenamed("revenue_id", "id"), reports, ["id"]
    )
    stored_facts = stored_facts.select(
        "id", F.struct(*foreign_keys, "revenue", "theaters").alias("stored")
    )
    action_sql = """
        CASE WHEN stored IS NULL THEN IF(is_sound, 'inserted', NULL)
             WHEN NOT (revenue <=> stored.revenue AND theaters <=> stored.theaters) THEN 'updated' END
    """
    changes = (
        last_per_key(corrections, ["id"], ["row_no"])
        .join(stored_facts, "id", "left")
        .selectExpr(
            "id AS revenue_id",
            *(f"coalesce(stored.{key}, {key}) AS {key}" for key in foreign_keys),
            "revenue",
            "theaters",
            f"{action_sql} AS merge_action",
        )
    )
    return apply_merge_changes(
        warehouse, FACT_REVENUE, changes.where("merge_action IS NOT NULL")
    )


def merge_current_films(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Upsert each film's attributes from its latest document (SCD Type 1).

    The merge key is title and release year, so a changed runtime does not add a second row.
    """
    merge_key = F.struct(*FILM_IDENTITY).alias("identity")
    attributes = F.struct(*CHANGING_ATTRIBUTES)
    normalized = documents.where("title IS NOT NULL").withColumn(
        "title", without_dots("title")
    )
    versions = normalized.select(
        merge_key, "fetched_at", "doc_no", attributes.alias("newest")
    )
    latest_versions = last_per_key(versions, ["identity"], ["fetched_at", "doc_no"])
    stored_films = warehouse.films.select("*", merge_key)

    updates = lookup_join(stored_films, latest_versions, "identity").where(
        attributes != F.col("newest")
    )
    updates = updates.selectExpr(
        "movie_id", "identity.*", "newest.*", "'updated' AS merge_action"
    )
    new_films = anti_join_aggregated(
        latest_versions, stored_films.select("identity").distinct(), "identity"
    )
    new_films = new_films.selectExpr(
        "identity.*", "newest.*", "'inserted' AS merge_action"
    )
    inserts = assign_surrogate_keys(
        new_films, warehouse.keys_given(DIM_MOVIES), "movie_id", FILM_IDENTITY
    )
    return apply_merge_changes(warehouse, DIM_MOVIES, updates.unionByName(inserts))


def sync_genre_bridge(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Sync each film's genres with its latest document, and return the added and removed links by genre name."""
    latest_documents = materialize(
        join_latest_document(
            warehouse.films, documents.where("genre IS NOT NULL"), "genre"
        )
    )
    links_before = warehouse.genre_links()
    load_members(warehouse, latest_documents, GENRES)

    # Re-read the links before diffing: an orphaned bridge row may reference a key just assigned to a new genre.
    differences = materialize(
        _diff_genre_links(latest_documents, warehouse.genre_links())
    )
    latest_genre_keys = warehouse.genres.groupBy("genre_name").agg(
        F.expr("max(genre_id) AS genre_id")
    )
    inserts = lookup_join(
        differences.where("change_kind = 'add'"), latest_genre_keys, "genre_name"
    )
    deletes = lookup_join(
        differences.where("change_kind = 'remove'"), warehouse.genres, "genre_name"
    )
    action = F.expr("IF(change_kind = 'add', 'inserted', 'deleted')")
    apply_merge_changes(
        warehouse,
        GENRES.bridge,
        inserts.unionByName(deletes).withColumn("merge_action", action),
    )
    return _diff_genre_links(latest_documents, links_before)


def _diff_genre_links(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Return the (``movie_id``, ``genre_name``) pairs found only in the documents (add) or the links (remove)."""
    desired_links = explode_list_members(documents, GENRES).selectExpr(
        "movie_id", "genre_name", "true AS is_wanted"
    )
    current_links = links.join(documents, "movie_id", "left_semi").selectExpr(
        "movie_id", "genre_name", "false"
    )
    return (
        desired_links.union(current_links)
        .groupBy("movie_id", "genre_name")
        .agg(
            F.expr(
                "CASE WHEN every(is_wanted) THEN 'add' WHEN NOT any(is_wanted) THEN 'remove' END AS change_kind"
            )
        )
        .where("change_kind IS NOT NULL")
    )


def purge_placeholders(
    warehouse: Warehouse, members: MultiValuedAttribute
) -> DataFrame:
    """Delete "N/A" and empty dimension members and their bridge rows, and return those rows with member names.

    Bridge rows are deleted first, so a failure between the writes leaves no orphans. To avoid reloading
    the members, set these values as the attribute's ``placeholders`` in later loads.
    """
    placeholders = warehouse.read(members.dimension).where(
        is_placeholder(members.name_column)
    )
    placeholders = placeholders.withColumn("merge_action", F.lit("deleted"))
    links = lookup_join(
        warehouse.read(members.bridge),
        materialize_for_size_estimate(placeholders),
        members.id_column,
    )
    apply_merge_changes(warehouse, members.bridge, links)
    apply_merge_changes(warehouse, members.dimension, placeholders)
    return links.drop("merge_action")
