"""Compare every built-in job that has an exact expected result with its DuckDB reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart.plans.catalog import JOBS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    data_folder,
    new_session,
    write_data_folder,
)

SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}

# These jobs have no exact expected result or no fixed schema. They are tested in other modules.
JOBS_WITHOUT_SQL = {
    "flatten_documents_wide",
    "flatten_parsed_documents",
    "stream_member_dimensions",
    "approx_distinct_titles",
    "approx_revenue_quantiles",
    "approx_frequent_keys",
    "predict_film_gross",
    "predict_genre_from_plot",
    "cluster_run_shapes",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since small jobs are dominated by single-threaded query planning."""
    large_utc_offset_conf = {"spark.sql.session.timeZone": "Pacific/Apia"}
    inputs = {
        "sample": (new_session(spark, {}), data_folder("sf0.01")),
        "awkward": (
            new_session(spark, CLUSTER_LIKE_CONF | large_utc_offset_conf),
            write_data_folder(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
            ),
        ),
        "empty": (
            new_session(spark, {}),
            write_data_folder(tmp_path_factory.mktemp("empty")),
        ),
    }

    def compare(name, data):
        session, folder = inputs[data]
        assert_matches_sql(JOBS[name](session, folder), folder, SQL_STATEMENTS[name])

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_sql
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_every_job_has_reference_sql_or_is_exempt():
    assert set(JOBS) - set(SQL_STATEMENTS) == JOBS_WITHOUT_SQL
