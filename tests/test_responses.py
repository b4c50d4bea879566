"""Tests for staging film API responses. All response bodies, including malformed ones, are synthetic."""

import json
from contextlib import nullcontext
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from reelmart.feeds import FILM_RESPONSES
from reelmart.functions import json_text
from reelmart.functions.json_bodies import with_parsed_body
from reelmart.loads import responses
from reelmart.loads.extraction import get_request_status
from reelmart.model import DOCUMENT_KEYS, STG_MOVIES
from reelmart.operators.constraints import ConstraintViolation
from reelmart.plans import staging, staging_sql
from reelmart.sources.landing import land_responses, read_raw_documents, read_responses
from tests.support import data_folder, make_df, collect_sorted_rows, run_sql

VALID_BODY = '{"Title": "Kiln", "Response": "True"}'


def make_responses_df(spark, *bodies, status_code=200):
    fetched_at = datetime(2020, 1, 1, microsecond=1)
    rows = [
        (response_id, fetched_at, "Kiln", status_code, body)
        for response_id, body in enumerate(bodies)
    ]
    return make_df(spark, FILM_RESPONSES.ddl, rows)


def test_accepts_only_single_valid_json_object_with_response_true(spark, warehouse):
    expected = {
        f" {VALID_BODY}\n": "accepted",
        '{"Response": "False", "Respons\\u0065": "True"}': "accepted",
        VALID_BODY.replace('"Kiln"', "[" * 50_000 + "]" * 50_000): "accepted",
        VALID_BODY.replace('"Kiln"', "[" * 50_000 + "]" * 49_999): "not_json",
        f"{VALID_BODY} {VALID_BODY}": "not_json",
        f"{VALID_BODY}, {VALID_BODY}": "not_json",
        f'{VALID_BODY}, "x"]': "not_json",
        VALID_BODY.replace('"', "'"): "not_json",
        VALID_BODY.replace("}", ",}"): "not_json",
        VALID_BODY.replace('"Kiln"', "NaN"): "not_json",
        VALID_BODY.replace('"Kiln"', "007"): "not_json",
        f"[{VALID_BODY}]": "not_object",
        "null": "not_object",
        VALID_BODY.replace('"True"', "true"): "refused",
        VALID_BODY.replace("Response", "response"): "refused",
    }
    triaged_df = responses.triage_responses(
        warehouse, make_responses_df(spark, *expected)
    )
    assert dict(collect_sorted_rows(triaged_df, "body_text", "outcome")) == expected
    assert warehouse.read(responses.ACCEPTED_RESPONSES).count() == 3
    assert warehouse.read(responses.REJECTED_RESPONSES).count() == len(expected) - 3


def test_staged_values_preserve_source_text(spark, warehouse):
    body = """{"Title": "old", "Title": "\\u00e9\\n", "Year": 1.50e3, "Rated": false, "Genre": ["War"], "Plot": "[1]",
               "Awards": "\\ud83c", "Ratings": [7, {"Value": "B+"}], "Response": "True"}"""
    staged_row = (
        responses.stage_responses(warehouse, make_responses_df(spark, body))
        .first()
        .asDict()
    )
    assert {
        name: value for name, value in staged_row.items() if value is not None
    } == dict(
        response_id=0,
        title="é\n",
        year="1.50e3",
        rated="false",
        plot="[1]",
        awards="\N{REPLACEMENT CHARACTER}",
        ratings_1_value="B+",
        response="True",
    )


def test_valid_body_with_http_error_status_is_quarantined(spark, warehouse):
    assert responses.stage_responses(
        warehouse, make_responses_df(spark, VALID_BODY, status_code=503)
    ).isEmpty()
    assert collect_sorted_rows(
        warehouse.read(responses.REJECTED_RESPONSES), "outcome", "body_text"
    ) == [("http_error", VALID_BODY)]


def test_strict_load_rejects_unknown_key_without_modifying_staging(spark, warehouse):
    responses.stage_responses(
        warehouse, make_responses_df(spark, VALID_BODY), strict=True
    )
    with pytest.raises(ConstraintViolation, match="Tagline"):
        responses.stage_responses(
            warehouse,
            make_responses_df(spark, VALID_BODY.replace("Title", "Tagline")),
            strict=True,
        )
    assert collect_sorted_rows(warehouse.read(STG_MOVIES), "title") == [("Kiln",)]


def test_leaf_extraction_handles_deep_nesting_and_keeps_last_duplicate_key(spark):
    nested_body = '{"d": ' * 50_000 + "1" + "}" * 50_000
    body = '{"a": {"b": 1, "c": [true, null, [], {}]}, "a_b": "later", "e_0": 1, "e": [-0.10]}'
    assert collect_sorted_rows(
        responses.extract_json_leaves(make_responses_df(spark, body, nested_body))
    ) == [
        (0, "a_b", "string", "later"),
        (0, "a_c_0", "boolean", "true"),
        (0, "a_c_1", "null", None),
        (0, "e_0", "number", "-0.10"),
        (1, "_".join("d" * 50_000), "number", "1"),
    ]


def test_wide_table_matches_json_leaves(spark):
    folder = data_folder("sf0.01")
    _, leaves = run_sql(folder, staging_sql.FLATTEN_JSON_LEAVES)
    wide_df = staging.flatten_documents_wide(spark, folder)
    rows = (row.asDict() for row in wide_df.collect())
    cells = [
        (row["response_id"], name.split("~")[0], row[name])
        for row in rows
        for name in wide_df.columns[1:]
    ]
    expected = {
        (response_id, key, value)
        for response_id, key, _, value in leaves
        if value is not None
    }
    assert {cell for cell in cells if cell[2] is not None} == expected


def test_pivot_creates_column_per_key_and_enforces_max_columns(spark):
    large_body = json.dumps(
        {"Ratings": [{"Source": "s", "Value": i} for i in range(1_100)]}
    )
    responses_df = make_responses_df(
        spark,
        '{"a.b": 1, "Title": "x", "title": "y", "response_id": 9, "": 0}',
        large_body,
    )
    wide_df = responses.pivot_documents(responses_df)
    first_row, second_row = (row.asDict() for row in sorted(wide_df.collect()))
    expected = {
        "response_id": 0,
        "~2": "0",
        "Title": "x",
        "a.b": "1",
        "response_id~2": "9",
        "title~2": "y",
    }
    assert {
        name: value for name, value in first_row.items() if value is not None
    } == expected
    assert (len(second_row), second_row["Ratings_1099_Value"]) == (
        2_200 + len(expected),
        "1099",
    )
    with pytest.raises(ValueError, match="more than 2000"):
        responses.pivot_documents(responses_df, max_columns=2_000)


def test_well_formed_bodies_skip_python_fallback(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        json_text, "describe", lambda *_: ("seen by Python", None, None, None)
    )
    responses_df = make_responses_df(
        spark,
        VALID_BODY,
        '{"Response": "False", "Error": "\\ud83c\\udf88", "code": 1.0}',
        "cut off",
    )
    assert collect_sorted_rows(
        responses.triage_responses(warehouse, responses_df),
        "response_id",
        "outcome",
        "error_text",
    ) == [
        (0, "accepted", None),
        (1, "refused", "🎈"),
        (2, "not_object", None),
    ]
    assert collect_sorted_rows(
        responses.stage_responses(warehouse, responses_df), "title"
    ) == [("Kiln",)]
    assert collect_sorted_rows(
        get_request_status(responses_df), "failures", "request_state"
    ) == [(1, "done")]


def generate_malformed_bodies() -> list[str]:
    rng = Random(1)
    tokens = [*'{}[],:"\\ \t0-.e', "null", '"a"', "\\u00e9", "\\n", ""]
    valid_body = '{"Title": "a\\"b", "Year": -1.5e3, "Ratings": [{"Value": true}, [null, {}]], "Response": "True"}'
    bodies = []
    for _ in range(5_000):
        characters = list(valid_body)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randint(0, 6)] = rng.choices(
                tokens, k=rng.randint(0, 2)
            )
        bodies.append("".join(characters))
    return bodies


def test_spark_and_both_decoders_agree_on_malformed_bodies(spark):
    bodies = generate_malformed_bodies()
    paths = [["Title"], ["Ratings", 0, "Value"]]
    expected = [json_text.describe(body, paths) for body in bodies]
    parsed_df = with_parsed_body(
        make_responses_df(spark, *bodies), F.col("body_text"), paths
    )
    for (_, body), (root_type, *other_fields) in zip(
        collect_sorted_rows(parsed_df, "response_id", "body"), expected, strict=True
    ):
        assert body.root == root_type and (
            root_type != "object" or list(body[1:]) == other_fields
        )
    leaves_df = responses.extract_json_leaves(make_responses_df(spark, *bodies)).where(
        "flat_key = 'Title' AND leaf_value IS NOT NULL"
    )
    titles = [
        (response_id, values[0])
        for response_id, (*_, values) in enumerate(expected)
        if values and values[0] is not None
    ]
    assert (
        collect_sorted_rows(leaves_df, "response_id", "leaf_value") == titles
        and 500 < len(titles) < 2_500
    )

    decoder = json.JSONDecoder(parse_int=str.encode, parse_float=str.encode)
    for body, (root_type, *_) in zip(bodies, expected):
        with nullcontext() if root_type else pytest.raises(ValueError):
            assert json_text._decode_with_stack(decoder, body) == json_text.decode(
                body if root_type else "0"
            )


def test_flatten_parsed_documents_preserves_all_ratings(spark):
    folder = data_folder("sf0.01")
    flattened_df = staging.flatten_parsed_documents(spark, folder)
    assert flattened_df.columns == [
        "response_id",
        *map(str.lower, DOCUMENT_KEYS),
        "rescued",
    ]
    rows_by_id = {
        row.response_id: row.asDict() | json.loads(row.rescued or "{}")
        for row in flattened_df.collect()
    }
    _, expected = run_sql(
        folder, "SELECT doc_no, release_year, ratings FROM film_documents"
    )
    assert any(len(ratings or ()) > 3 for *_, ratings in expected)
    for doc_no, release_year, ratings in expected:
        assert rows_by_id[doc_no]["year"] == release_year
        staged_ratings = [
            rows_by_id[doc_no][f"ratings_{position}_value"] for position in range(3)
        ]
        staged_ratings += [
            rating.get("rating_value") if rating else None
            for rating in rows_by_id[doc_no].get("ratings_rest", [])
        ]
        source_ratings = [rating and rating["rating_value"] for rating in ratings or ()]
        assert staged_ratings == source_ratings + [None] * (3 - len(source_ratings))


def test_landed_responses_round_trip(spark, tmp_path):
    responses_df = make_responses_df(
        spark, VALID_BODY, "cut\r\noff \\ 🎈", "", None, status_code=None
    )
    land_responses(responses_df, str(tmp_path))
    assert collect_sorted_rows(
        read_responses(spark, str(tmp_path))
    ) == collect_sorted_rows(responses_df)


@pytest.mark.parametrize("one_per_file", [False, True])
def test_raw_documents_without_status_code_can_be_staged(spark, tmp_path, one_per_file):
    text = (
        json.dumps(json.loads(VALID_BODY), indent=2)
        if one_per_file
        else f"[]\n{VALID_BODY}"
    )
    (tmp_path / "kiln.json").write_text(text)
    parsed_df = responses.parse_responses(
        read_raw_documents(spark, str(tmp_path), one_per_file)
    )
    assert collect_sorted_rows(
        responses.get_accepted_documents(parsed_df), "title"
    ) == [("Kiln",)]
