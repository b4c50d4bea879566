"""Tests for film service extraction. The URL, API key and responses are fake; no network calls are made."""

import io
import json
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlparse
from urllib.response import addinfourl

import pytest

from reelmart.loads import extraction
from reelmart.sources import film_service
from tests.support import report, reports, collect_sorted_rows

BASE_URL = "https://films.example/"


def build_title_requests(spark, *titles, **options):
    reports_df = reports(
        spark, *(report(row_no, title=title) for row_no, title in enumerate(titles))
    )
    return extraction.title_requests(reports_df, **options)


def make_fake_service(**outcome_by_title):
    """Return a fake service that finds every title except those mapped to "busy", "unknown" or "fatal"."""

    def handle_request(params):
        outcome = outcome_by_title.get(params["t"])
        if outcome == "fatal":
            raise RuntimeError("the worker is gone")
        return (
            (503, "")
            if outcome == "busy"
            else (200, json.dumps({"Response": str(outcome != "unknown")}))
        )

    return handle_request


def test_titles_are_requested_once_in_order_of_appearance(spark):
    requests_df = build_title_requests(
        spark, "b", None, "a", "b", "", allowance=2, constants={"plot": "full"}
    )
    assert collect_sorted_rows(
        requests_df, "request_no", "first_row_no", "in_first_run", "parameters"
    ) == [
        (1, 0, True, {"plot": "full", "t": "b"}),
        (2, 2, True, {"plot": "full", "t": "a"}),
        (3, 4, False, {"plot": "full", "t": ""}),
    ]


def test_rejects_api_key_in_stored_request_parameters(spark):
    with pytest.raises(ValueError, match="key"):
        build_title_requests(spark, "a", constants={"ApiKey": "made-up"})


def test_rerun_fetches_new_titles_before_retries_and_skips_completed(
    spark, warehouse, tmp_path
):
    requests_df = build_title_requests(spark, "a", "b", "c", "d")
    folder = str(tmp_path / "responses")
    responses_df = extraction.fetch_documents(
        requests_df,
        make_fake_service(a="busy", b="unknown"),
        folder,
        allowance=3,
        tasks=2,
    )
    retry_table = warehouse.table(extraction.TITLES_TO_RETRY)
    status_df = extraction.plan_retries(retry_table, responses_df)
    assert collect_sorted_rows(status_df, "asked_title", "request_state") == [
        ("a", "retry"),
        ("b", "not_found"),
        ("c", "done"),
    ]
    assert collect_sorted_rows(retry_table.read()) == [("a", 1)]

    responses_df = extraction.fetch_documents(
        requests_df, make_fake_service(), folder, tasks=2
    )
    assert collect_sorted_rows(responses_df, "response_id", "asked_title") == list(
        enumerate("abcda", start=1)
    )


def test_interrupted_run_preserves_completed_batches(spark, tmp_path):
    requests_df = build_title_requests(spark, "a", "b", "c")
    folder = str(tmp_path)
    with pytest.raises(Exception, match="the worker is gone"):
        extraction.fetch_documents(
            requests_df, make_fake_service(c="fatal"), folder, tasks=1, wave_size=2
        )
    responses_df = extraction.fetch_documents(
        requests_df, make_fake_service(a="fatal", b="fatal"), folder, tasks=1
    )
    assert collect_sorted_rows(responses_df, "response_id", "asked_title") == list(
        enumerate("abc", start=1)
    )


@pytest.fixture
def call(monkeypatch):
    """Call the client with ``urlopen`` patched to return or raise ``outcome``, recording the query and timeout."""
    monkeypatch.setenv("FILM_SERVICE_KEY", "made-up")

    def call_client(outcome, **options):
        def fake_urlopen(url, timeout):
            call_client.seen = parse_qs(urlparse(url).query), timeout
            if isinstance(outcome, Exception):
                raise outcome
            return addinfourl(io.BytesIO(outcome), {}, url, 200)

        monkeypatch.setattr(film_service, "urlopen", fake_urlopen)
        return film_service.FilmService(BASE_URL, **options)({"t": "Salt & Été"})

    return call_client


def test_client_sends_title_and_api_key_with_timeout(call):
    assert call("é".encode()) == (200, "é")
    assert call.seen == ({"t": ["Salt & Été"], "apikey": ["made-up"]}, 30)


def test_client_returns_failures_instead_of_raising(call):
    assert call(HTTPError(BASE_URL, 503, "", {}, io.BytesIO(b"busy"))) == (503, "busy")
    assert call(URLError("no route")) == (None, None)
    assert call(b"too slow", timeout_seconds=-1) == (None, None)


def test_client_requires_api_key(call):
    with pytest.raises(RuntimeError, match="NO_SUCH_VARIABLE"):
        call(b"", key_variable="NO_SUCH_VARIABLE")


def test_invalid_url_is_rejected_before_api_key_is_added():
    with pytest.raises(ValueError, match="not an HTTP address: films.example$"):
        film_service.FilmService("films.example")
