from datetime import date

import pytest

from reelmart import model
from reelmart.loads.build import BuildOptions, build_from_feeds
from reelmart.loads.facts import REJECTED_REPORTS
from reelmart.model import GENRES
from reelmart.operators.constraints import ConstraintViolation
from reelmart.plans import quality, staging
from tests.support import (
    Crash,
    fail_next_write,
    data_folder,
    document,
    documents,
    report,
    reports,
    collect_sorted_rows,
)

TABLES = (
    model.DIM_MOVIES,
    model.DIM_DISTRIBUTION,
    GENRES.dimension,
    GENRES.bridge,
    model.FACT_REVENUE,
)

EXPECTED_AFTER_INITIAL_LOAD = {
    "dim_movies": [(1, "Kiln", "2019", None, None, None)],
    "dim_distribution": [(1, "Acme")],
    "dim_genre": [(1, "Drama"), (2, "War")],
    "bridge_movie_genre": [(1, 1), (1, 2)],
    "fact_revenue": [("r1", 1, 20200302, 1, 100, 1)],
}


def run_initial_load(warehouse, **options):
    reports_df = reports(warehouse.spark, report(1), report(2, title="Unknown"))
    documents_df = documents(warehouse.spark, document(1, genre="War, Drama"))
    build_from_feeds(
        reports_df,
        documents_df,
        warehouse.folder,
        BuildOptions(lists=[GENRES], **options),
    )


def run_incremental_load(warehouse, **options):
    reports_df = reports(
        warehouse.spark,
        report(3, title="Amber", distributor="A", report_date=date(2021, 1, 1)),
    )
    documents_df = documents(
        warehouse.spark, document(2, title="Amber", genre="Action, War")
    )
    build_from_feeds(
        reports_df,
        documents_df,
        warehouse.folder,
        BuildOptions(lists=[GENRES], **options),
    )


def read_tables(warehouse):
    return {spec.name: collect_sorted_rows(warehouse.read(spec)) for spec in TABLES}


def get_table_versions(warehouse, specs=TABLES):
    return [warehouse.table(spec).version for spec in specs]


def test_rerun_is_idempotent_and_incremental_load_preserves_surrogate_keys(warehouse):
    run_initial_load(warehouse)
    initial_versions = get_table_versions(warehouse)
    run_initial_load(warehouse)
    assert (read_tables(warehouse), get_table_versions(warehouse)) == (
        EXPECTED_AFTER_INITIAL_LOAD,
        initial_versions,
    )

    run_incremental_load(warehouse, strict=True)
    new_rows = {
        "dim_movies": [(2, "Amber", "2019", None, None, None)],
        "dim_distribution": [(2, "A")],
        "dim_genre": [(3, "Action")],
        "bridge_movie_genre": [(2, 2), (2, 3)],
        "fact_revenue": [("r3", 2, 20210101, 2, 100, 1)],
    }
    assert read_tables(warehouse) == {
        name: rows + new_rows[name]
        for name, rows in EXPECTED_AFTER_INITIAL_LOAD.items()
    }
    assert collect_sorted_rows(warehouse.read(model.STG_REVENUES), "id") == [("r3",)]
    assert [
        "revenue_year=2021" in path
        for path in warehouse.facts_of_year(2021).inputFiles()
    ] == [True]


@pytest.mark.parametrize(
    ("failing_table", "published", "delivery"),
    [
        (model.STG_MOVIES, False, "monday"),
        (GENRES.dimension, True, None),
        (model.FACT_REVENUE, False, "monday"),
    ],
    ids=["staging", "dimension", "fact"],
)
def test_restart_after_crash_matches_uninterrupted_run(
    warehouse, monkeypatch, failing_table, published, delivery
):
    warehouse.create_tables()
    fail_next_write(monkeypatch, warehouse.table(failing_table), published)
    with pytest.raises(Crash):
        run_initial_load(warehouse, delivery=delivery)
    assert warehouse.facts.isEmpty()
    run_initial_load(warehouse, delivery=delivery)
    assert read_tables(warehouse) == EXPECTED_AFTER_INITIAL_LOAD
    assert collect_sorted_rows(
        warehouse.read(REJECTED_REPORTS), "row_no", "reason"
    ) == [(2, "no_film")]


def test_named_delivery_resumes_after_interleaved_load_and_rerun_is_noop(warehouse):
    run_initial_load(warehouse, delivery="monday", stop_after="dimensions")
    run_incremental_load(warehouse, delivery="tuesday", stop_after="staging")
    run_initial_load(warehouse, delivery="monday")
    assert read_tables(warehouse) == EXPECTED_AFTER_INITIAL_LOAD
    final_versions = get_table_versions(warehouse, model.ALL_TABLES)
    run_initial_load(warehouse, delivery="monday")
    assert get_table_versions(warehouse, model.ALL_TABLES) == final_versions


def test_strict_build_reports_all_violations_and_writes_nothing(spark, warehouse):
    reports_df = reports(spark, report(1, revenue=None), report(2, id="r1"))
    documents_df = documents(spark, document(1, genre="War, W.ar"))
    with pytest.raises(
        ConstraintViolation, match="required values.*revenue ids.*bridge pairs"
    ):
        build_from_feeds(
            reports_df, documents_df, warehouse.folder, BuildOptions(strict=True)
        )
    assert not any(get_table_versions(warehouse, model.ALL_TABLES))


@pytest.mark.parametrize(
    "job",
    [
        quality.check_required_values,
        quality.check_revenue_id_unique,
        quality.check_bridge_pairs_unique,
        quality.check_foreign_keys,
        staging.csv_rejects,
        staging.document_key_drift,
    ],
)
def test_strict_check_raises_on_dirty_data(spark, job):
    with pytest.raises(ConstraintViolation):
        job(spark, data_folder("sf0.01"), strict=True)


def test_build_supports_custom_multi_valued_attribute(spark, warehouse):
    languages = model.MultiValuedAttribute("language", "languages")
    documents_df = documents(spark, document(1, languages="Velmish, Brevian"))
    build_from_feeds(
        reports(spark), documents_df, warehouse.folder, BuildOptions(lists=[languages])
    )
    assert collect_sorted_rows(warehouse.read(languages.dimension)) == [
        (1, "Brevian"),
        (2, "Velmish"),
    ]
    assert collect_sorted_rows(warehouse.read(languages.bridge)) == [(1, 1), (1, 2)]
