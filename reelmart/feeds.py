"""Schemas of the four raw feeds: revenue CSV lines, typed reports, film service responses and film documents."""

from __future__ import annotations

from reelmart.model import REPORT_COLUMNS
from reelmart.schema import TableSpec

CSV_LINES = TableSpec(
    "revenue_csv_lines", dict(file_name="string", line_no="bigint", line_text="string")
)

REVENUE_REPORTS = TableSpec(
    "revenue_reports",
    dict(row_no="bigint", **REPORT_COLUMNS, received_at="timestamp_ntz"),
)

FILM_RESPONSES = TableSpec(
    "film_responses",
    dict(
        response_id="bigint",
        fetched_at="timestamp_ntz",
        asked_title="string",
        status_code="int",
        body_text="string",
    ),
)

DOCUMENT_TEXT_COLUMNS = (
    "title release_year rated released runtime genre director writer actors plot languages country awards poster "
    "metascore imdb_rating imdb_votes imdb_id film_type dvd box_office production website response"
).split()

FILM_DOCUMENTS = TableSpec(
    "film_documents",
    dict(
        doc_no="bigint",
        fetched_at="timestamp_ntz",
        **dict.fromkeys(DOCUMENT_TEXT_COLUMNS, "string"),
        ratings="array<struct<rating_source: string, rating_value: string>>",
    ),
)
