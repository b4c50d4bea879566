"""Stage raw film service responses as documents: validation, flattening and schema drift detection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.feeds import FILM_RESPONSES
from reelmart.functions import json_bodies
from reelmart.functions.json_text import Path
from reelmart.model import DOCUMENT_KEYS, MAX_STAGED_RATINGS, STG_MOVIES
from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.joins import lookup_join
from reelmart.operators.reshape import ExtraColumnPolicy, align_to_schema, flatten
from reelmart.runtime import run_in_parallel, materialize, short_lived_scratch
from reelmart.schema import TableSpec, quarantine_table
from reelmart.warehouse import Warehouse

_CLASSIFIED_COLUMNS = dict(
    **FILM_RESPONSES.columns, outcome="string", error_text="string"
)
ACCEPTED_RESPONSES = TableSpec("accepted_responses", _CLASSIFIED_COLUMNS)
REJECTED_RESPONSES = quarantine_table("rejected_responses", _CLASSIFIED_COLUMNS)

# Maps parsed document columns to their staging names, where the two differ.
STAGING_COLUMN_MAP = {
    "doc_no": "response_id",
    "release_year": "year",
    "languages": "language",
    "imdb_rating": "imdbrating",
    "imdb_votes": "imdbvotes",
    "imdb_id": "imdbid",
    "film_type": "type",
    "box_office": "boxoffice",
    **{
        f"ratings_{position}_rating_{field}": f"ratings_{position}_{field}"
        for position in range(MAX_STAGED_RATINGS)
        for field in ("source", "value")
    },
}

_OUTCOME_SQL = """
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
         WHEN body.root IS NULL THEN 'not_json'
         WHEN body.root != 'object' THEN 'not_object'
         WHEN body.response IS DISTINCT FROM 'True' THEN 'refused'
         ELSE 'accepted' END
"""


def _classify_responses(responses: DataFrame, paths: Sequence[Path] = ()) -> DataFrame:
    parsed = json_bodies.with_parsed_body(responses, F.col("body_text"), paths)
    return parsed.selectExpr(
        "*", f"{_OUTCOME_SQL} AS outcome", "body.error AS error_text"
    )


def triage_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Classify each response independently, write accepted and rejected ones to separate tables, and return all."""
    classified = materialize(_classify_responses(responses).drop("body"))
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(
            ACCEPTED_RESPONSES, classified.where("outcome = 'accepted'")
        ),
        lambda: warehouse.quarantine(
            REJECTED_RESPONSES, classified.where("outcome != 'accepted'")
        ),
    )
    return classified


def parse_responses(responses: DataFrame) -> DataFrame:
    """Classify responses and extract the staging fields, parsing each body once. Only rejects keep ``body_text``."""
    paths = [
        [int(segment) if segment.isdigit() else segment for segment in key.split("_")]
        for key in DOCUMENT_KEYS
    ]
    classified = _classify_responses(responses, paths)
    classified = classified.withColumn(
        "body_text", F.expr("IF(outcome = 'accepted', NULL, body_text)")
    )
    value_exprs = (
        f"body.content[{position}] AS `{key}`"
        for position, key in enumerate(DOCUMENT_KEYS)
    )
    return classified.selectExpr(*_CLASSIFIED_COLUMNS, *value_exprs)


def get_accepted_documents(parsed: DataFrame) -> DataFrame:
    """Return the accepted responses aligned to the staging schema."""
    return align_to_schema(
        parsed.where("outcome = 'accepted'"), STG_MOVIES.columns, extras="drop"
    )


def stage_responses(
    warehouse: Warehouse, responses: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the staging table with the accepted responses, quarantine the rest, and return the table.

    With ``strict``, any key outside the staging schema fails the load before staging is modified.
    """
    with short_lived_scratch():
        if strict:
            enforce_constraints(build_drift_checks(detect_key_drift(responses)))
        parsed = materialize(parse_responses(responses))
        rejected = parsed.where("outcome != 'accepted'").select(
            *REJECTED_RESPONSES.columns
        )
        staged, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.replace(STG_MOVIES, get_accepted_documents(parsed)),
            lambda: warehouse.quarantine(REJECTED_RESPONSES, rejected),
        )
    return staged


def convert_documents_to_staging(
    documents: DataFrame, extras: ExtraColumnPolicy = "drop"
) -> DataFrame:
    """Convert already parsed documents to the staging schema.

    Staging has columns for the first three ratings only; ``extras`` controls how the rest are handled.
    """
    flattened = flatten(
        documents.drop("fetched_at"), list_width=MAX_STAGED_RATINGS
    ).withColumnsRenamed(STAGING_COLUMN_MAP)
    return align_to_schema(flattened, STG_MOVIES.columns, extras)


def convert_staging_to_documents(staged: DataFrame) -> DataFrame:
    """Rename staging columns to the names used by the dimension and bridge loads."""
    return staged.withColumnsRenamed(
        {staged_name: name for name, staged_name in STAGING_COLUMN_MAP.items()}
    )


def _flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten each successful JSON object response into ``leaves``, an array of (``flat_key``, ``token``) structs.

    Bodies with the same shape share flattened keys, so keys are computed once per shape and joined to the tokens.
    """
    body_text = F.col("body_text")
    bodies = responses.where("status_code = 200").withColumn(
        "shape", json_bodies.shape(body_text)
    )
    keys_by_shape = (
        bodies.select("shape")
        .distinct()
        .select(F.md5("shape"), json_bodies.flatten_keys("shape"))
    )
    keys_by_shape = materialize(keys_by_shape.toDF("shape", "flat_key").dropna())
    tokens = bodies.select(
        "response_id",
        F.md5("shape").alias("shape"),
        json_bodies.extract_leaf_tokens(body_text).alias("token"),
    )
    leaves = F.filter(
        F.arrays_zip("flat_key", "token"), lambda leaf: leaf.flat_key.isNotNull()
    )
    return lookup_join(tokens, keys_by_shape, "shape", "left").select(
        "response_id", leaves.alias("leaves")
    )


def extract_json_leaves(responses: DataFrame) -> DataFrame:
    """Return one row per leaf of each successful JSON object response, regardless of structure or depth."""
    leaf_type = json_bodies.leaf_type(F.col("token"))
    leaf_value = json_bodies.leaf_value(F.col("token"))
    leaves = _flatten_responses(responses).select("response_id", F.inline("leaves"))
    return leaves.select(
        "response_id",
        "flat_key",
        leaf_type.alias("leaf_type"),
        leaf_value.alias("leaf_value"),
    )


def pivot_documents(responses: DataFrame, max_columns: int | None = None) -> DataFrame:
    """Pivot to one row per JSON object and one column per distinct flattened key, in code point order.

    A key that is empty or collides case-insensitively with an earlier column gets the suffix ``~2``, ``~3``
    and so on. Raises ``ValueError`` if ``max_columns`` is set and the number of keys exceeds it.
    """
    values = F.transform("leaves.token", json_bodies.leaf_value)
    entries = F.map_from_arrays("leaves.flat_key", values).alias("entries")
    documents = materialize(
        _flatten_responses(responses).select("response_id", entries)
    ).where("entries IS NOT NULL")
    distinct_keys = documents.select(F.explode(F.map_keys("entries"))).distinct()
    keys = sorted(
        key
        for (key,) in (
            distinct_keys.collect()
            if max_columns is None
            else distinct_keys.take(max_columns + 1)
        )
    )
    if max_columns is not None and len(keys) > max_columns:
        raise ValueError(f"the documents have more than {max_columns} flat keys")
    used_names, columns = {"", "response_id"}, []
    for key in keys:
        candidate_names = (
            f"{key}~{suffix}" if suffix > 1 else key for suffix in count(1)
        )
        name = next(name for name in candidate_names if name.lower() not in used_names)
        used_names.add(name.lower())
        columns.append(F.col("entries")[key].alias(name))
    return documents.select("response_id", *columns)


def detect_key_drift(responses: DataFrame) -> DataFrame:
    """Count the accepted responses with and without each expected or observed flattened key."""
    accepted = _classify_responses(responses.where("status_code = 200")).where(
        "outcome = 'accepted'"
    )
    shapes = accepted.groupBy(json_bodies.shape(F.col("body_text")).alias("shape"))
    shapes = shapes.agg(
        F.expr("count(*) AS responses"), F.expr("min(response_id) AS response_id")
    )
    # Add one null sentinel key per response, so its count is the total number of responses.
    keys_with_sentinel = F.array_append(
        F.array_compact(json_bodies.flatten_keys("shape")), F.lit(None).cast("string")
    )
    observed_keys = shapes.withColumn("keys", keys_with_sentinel).selectExpr(
        "explode(keys) AS flat_key", "responses", "response_id"
    )
    expected_keys = responses.sparkSession.range(1).select(
        F.explode(F.lit(DOCUMENT_KEYS)), F.lit(0), F.lit(None)
    )
    key_counts = materialize(
        observed_keys.union(expected_keys)
        .groupBy("flat_key")
        .agg(
            F.expr("max(response_id IS NULL) AS is_expected"),
            F.expr("sum(responses) AS present"),
            F.expr("min(response_id) AS first_response_id"),
        )
    )
    absent_count = key_counts.agg(F.max("present")).scalar() - F.col("present")
    return key_counts.where("flat_key IS NOT NULL").select(
        "flat_key",
        "is_expected",
        "present",
        absent_count.alias("absent"),
        "first_response_id",
    )


def build_drift_checks(drift: DataFrame) -> dict[str, DataFrame]:
    """Return the schema drift checks enforced in strict mode."""
    return {
        "document keys that staging has no column for": drift.where("NOT is_expected")
    }
