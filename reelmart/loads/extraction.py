"""Film service extraction: build title requests, call the API, and track request status so runs can resume."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.feeds import FILM_RESPONSES
from reelmart.functions.json_bodies import with_parsed_body
from reelmart.operators.ordering import first_per_key, last_per_key, add_row_numbers
from reelmart.runtime import materialize
from reelmart.schema import TableSpec
from reelmart.sources.film_service import (
    KEY_PARAMETER,
    TITLE_PARAMETER,
    ServiceResponse,
)
from reelmart.sources.folders import Folder
from reelmart.sources.landing import land_responses, read_responses
from reelmart.sources.tables import Table

# Number of titles flagged as ``in_first_run``, for a trial on a small API quota. This does not limit fetching.
TRIAL_TITLES = 5

# Maps title requests to the latest response for each title that has one.
ResponseSource = Callable[[DataFrame], DataFrame]

TITLE_REQUESTS = TableSpec(
    "title_requests",
    dict(
        title="string",
        request_no="bigint",
        first_row_no="bigint",
        in_first_run="boolean",
        parameters="map<string, string>",
    ),
)
TITLES_TO_RETRY = TableSpec("titles_to_retry", dict(title="string", attempts="bigint"))


def title_requests(
    reports: DataFrame,
    allowance: int = TRIAL_TITLES,
    constants: Mapping[str, str] | None = None,
    order: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Build one request per distinct report title, adding ``constants`` to its parameters.

    Titles are numbered by first occurrence when sorted by ``order``, which must end with ``row_no``.
    """
    constants = {
        name: value
        for name, value in (constants or {}).items()
        if name != TITLE_PARAMETER
    }
    if KEY_PARAMETER in map(str.lower, constants):
        raise ValueError(
            "requests are stored, so the service key must not be among their parameters"
        )
    titles = first_per_key(
        reports.where("title IS NOT NULL").select("title", *order), ["title"], order
    )
    constant_literals = (
        F.lit(str(part)) for pair in constants.items() for part in pair
    )
    return add_row_numbers(titles, [*order, "title"], "request_no").select(
        "title",
        "request_no",
        F.col("row_no").alias("first_row_no"),
        (F.col("request_no") <= allowance).alias("in_first_run"),
        F.create_map(*constant_literals, F.lit(TITLE_PARAMETER), "title").alias(
            "parameters"
        ),
    )


def get_request_status(responses: DataFrame) -> DataFrame:
    """Return each requested title's status: ``done`` if ever found, ``not_found`` if reported missing, else ``retry``."""
    state_expr = "CASE WHEN found IS NOT NULL THEN 'done' WHEN answers > 0 THEN 'not_found' ELSE 'retry' END"
    return (
        with_parsed_body(responses, F.expr("IF(status_code = 200, body_text, NULL)"))
        .withColumn("answer", F.col("body.response"))
        .groupBy("asked_title")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count_if(answer IN ('True', 'False')) AS answers"),
            F.expr(
                "max(IF(answer = 'True', struct(fetched_at, response_id), NULL)) AS found"
            ),
        )
        .selectExpr(
            "asked_title",
            "attempts",
            "attempts - answers AS failures",
            f"{state_expr} AS request_state",
            "found.response_id",
        )
    )


def plan_retries(retry_table: Table, responses: DataFrame) -> DataFrame:
    """Overwrite ``retry_table`` with the titles to retry, and return the status of every title."""
    status = materialize(get_request_status(responses))
    retry_table.replace(
        status.where("request_state = 'retry'").selectExpr(
            "asked_title AS title", "attempts"
        )
    )
    return status


def fetch_documents(
    requests: DataFrame,
    service: Callable[[Mapping[str, str]], ServiceResponse],
    folder: str,
    allowance: int | None = None,
    tasks: int = 8,
    calls_per_task: int = 4,
    wave_size: int = 100_000,
) -> DataFrame:
    """Call ``service`` once per title with no definitive response in ``folder``, and return all landed responses.

    The service receives up to ``tasks * calls_per_task`` concurrent calls. Responses are written in
    batches of ``wave_size`` titles, so an interruption loses at most one batch. Failed calls are also written,
    and retried on the next run. If ``allowance`` caps the calls, titles with the fewest attempts take priority.
    """
    spark = requests.sparkSession
    empty_responses = FILM_RESPONSES.empty(spark)
    arrow_schema = to_arrow_schema(empty_responses.schema)

    def read_landed_responses() -> DataFrame:
        return (
            read_responses(spark, folder)
            if Folder(spark, folder).exists()
            else empty_responses
        )

    def fetch_response(request: dict) -> dict:
        status_code, body = service(dict(request["parameters"]))
        return dict(
            request,
            status_code=status_code,
            body_text=body,
            fetched_at=datetime.now(UTC).replace(tzinfo=None),
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(fetch_response, batch.to_pylist())), arrow_schema
                )

    existing_responses = read_landed_responses()
    status = get_request_status(existing_responses).selectExpr(
        "asked_title AS title", "request_state", "attempts"
    )
    pending_requests = requests.join(status, "title", "left").where(
        "coalesce(request_state, 'retry') = 'retry'"
    )
    queue = add_row_numbers(
        pending_requests, [F.asc_nulls_first("attempts"), "request_no"], "turn"
    )
    max_response_id = existing_responses.agg(F.max("response_id")).first()[0] or 0
    request_count = (
        queue.count() if allowance is None else min(queue.count(), allowance)
    )
    for offset in range(0, request_count, wave_size):
        request_batch = queue.where(
            F.col("turn").between(offset + 1, min(offset + wave_size, request_count))
        )
        request_batch = request_batch.selectExpr(
            f"turn + {max_response_id} AS response_id",
            "title AS asked_title",
            "parameters",
        )
        land_responses(
            request_batch.repartition(tasks, "response_id").mapInArrow(
                fetch_partition, empty_responses.schema
            ),
            folder,
        )
    return read_landed_responses()


def make_recorded_source(responses: DataFrame) -> ResponseSource:
    """Create a source that returns the latest recorded response for each requested title, matched exactly."""

    def get_latest_responses(requests: DataFrame) -> DataFrame:
        order_by = ["fetched_at", "response_id"]
        latest = last_per_key(
            responses.select("asked_title", *order_by), ["asked_title"], order_by
        )
        matched = latest.join(
            requests.selectExpr("title AS asked_title"), "asked_title"
        )
        return responses.join(matched.select("response_id"), "response_id")

    return get_latest_responses


def make_live_source(
    service: Callable[[Mapping[str, str]], ServiceResponse], folder: str
) -> ResponseSource:
    """Create a source that calls ``service`` and writes to ``folder``, skipping titles already resolved there."""
    return lambda requests: make_recorded_source(
        fetch_documents(requests, service, folder)
    )(requests)
