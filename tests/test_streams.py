"""Tests for streaming jobs across restarts and crashes. IDs and malformed lines are synthetic."""

import re
import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reelmart import model
from reelmart.feeds import FILM_DOCUMENTS, REVENUE_REPORTS
from reelmart.loads import dimensions
from reelmart.loads.facts import REJECTED_REPORTS, to_staging_schema, load_facts
from reelmart.loads.revenue_files import HEADER, REJECTED_LINES
from reelmart.operators.joins import prefilter_by_keys
from reelmart.plans import streams, streams_sql
from reelmart.sources.replay import land_rows
from reelmart.streaming import batches, loads, totals, waiting_reports
from reelmart.warehouse import Warehouse
from tests.support import (
    fail_next_write,
    data_folder,
    document,
    documents,
    make_df,
    report,
    reports,
    collect_sorted_rows,
    run_sql,
    work_of,
)

MONDAY = date(2020, 3, 2)
NEXT_MONDAY = date(2020, 3, 9)


class LandingFolder:
    """A landing directory that tests populate incrementally and read as a stream."""

    def __init__(self, spark, tmp_path, spec):
        self.spark = spark
        self.spec = spec
        self.folder = tmp_path / spec.name
        self.folder.mkdir()

    def land(self, *rows):
        land_rows(
            make_df(self.spark, self.spec.ddl, rows).coalesce(2), str(self.folder)
        )

    @property
    def stream(self):
        return batches.read_feed(self.spark, str(self.folder), self.spec)


@pytest.fixture
def report_feed(spark, tmp_path):
    return LandingFolder(spark, tmp_path, REVENUE_REPORTS)


@pytest.fixture
def document_feed(spark, tmp_path):
    return LandingFolder(spark, tmp_path, FILM_DOCUMENTS)


@pytest.fixture
def crash_and_resume(warehouse, monkeypatch):
    def run(start_query, spec, after_commit=False):
        fail_next_write(monkeypatch, warehouse.table(spec), after_commit)
        with pytest.raises(StreamingQueryException, match="Crash"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_each_csv_file_is_staged_once(warehouse, tmp_path, crash_and_resume):
    landing_dir = tmp_path / "csv"
    landing_dir.mkdir()

    def start_query():
        return loads.stage_landing_files(warehouse, str(landing_dir))

    (landing_dir / "a.csv").write_text(",".join(HEADER) + "\n,,Kiln,5,,\ncut off\n")
    crash_and_resume(start_query, loads.LANDING_LEDGER)
    (landing_dir / "b.csv").write_text("no header\n,,Kiln,7,,\n")
    start_query().awaitTermination()
    assert [
        row[1:] for row in collect_sorted_rows(warehouse.read(loads.LANDING_LEDGER))
    ] == [(True, 1, 1, 5), (False, 0, 1, 0)]
    assert collect_sorted_rows(warehouse.read(model.STG_REVENUES), "revenue") == [(5,)]
    assert collect_sorted_rows(warehouse.read(REJECTED_LINES), "reason") == [
        ("bad_header",),
        ("bad_shape",),
    ]


def test_each_id_is_loaded_into_fact_table_once(
    spark, warehouse, report_feed, crash_and_resume
):
    dimensions.load_calendar(warehouse)
    dimensions.load_films(warehouse, documents(spark, document(1)))

    def start_query():
        return loads.load_arriving_reports(warehouse, report_feed.stream)

    report_feed.land(report(1), report(2, revenue=None))
    crash_and_resume(start_query, model.FACT_REVENUE)
    report_feed.land(report(3, id="r1", revenue=7), report(4, id="r2", distributor="A"))
    start_query().awaitTermination()
    assert collect_sorted_rows(
        warehouse.facts, "revenue_id", "distribution_id", "revenue"
    ) == [("r1", 1, 100), ("r2", 2, 100)]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_REPORTS), "row_no", "reason"
    ) == [(2, "no_revenue"), (3, "already_stored")]


def test_surrogate_keys_are_stable_after_crash(
    warehouse, document_feed, crash_and_resume
):
    def start_query():
        return loads.load_arriving_members(
            warehouse, document_feed.stream, [model.GENRES, model.ACTORS]
        )

    document_feed.land(document(1, genre="War", actors="Z"))
    start_query().awaitTermination()
    document_feed.land(document(2, genre="Drama, War", actors="A"))
    crash_and_resume(start_query, model.ACTORS.dimension)
    assert collect_sorted_rows(warehouse.genres) == [(1, "War"), (2, "Drama")]
    assert collect_sorted_rows(warehouse.read(model.ACTORS.dimension)) == [
        (1, "Z"),
        (2, "A"),
    ]


def test_streamed_dimensions_have_same_names_and_keys_as_batch_load(spark):
    data_dir = data_folder("sf0.01")
    members = collect_sorted_rows(
        streams.stream_member_dimensions(spark, data_dir, parts=3)
    )
    _, expected = run_sql(data_dir, streams_sql.MEMBERS_AFTER_ONE_BATCH)
    for column in (1, 2):
        assert sorted((row[0], row[column]) for row in members) == sorted(
            (row[0], row[column]) for row in expected
        )


def test_daily_totals_count_first_report_per_id_once(
    warehouse, report_feed, crash_and_resume
):
    def start_query():
        return totals.keep_daily_totals(warehouse, report_feed.stream)

    report_feed.land(
        report(2, id="r1", revenue=999),
        report(1, received_at=datetime(2020, 3, 9, 23, 59)),
    )
    crash_and_resume(start_query, totals.DAILY_TOTALS)
    assert collect_sorted_rows(warehouse.read(totals.DAILY_TOTALS)) == [
        (MONDAY, "Acme", 1, 100, 0, 0)
    ]

    # Crash after the totals are committed but before the checkpoint marks the batch as complete.
    late_report = report(3, revenue=5, received_at=datetime(2020, 3, 10))
    report_feed.land(late_report)
    crash_and_resume(start_query, totals.DAILY_TOTALS, after_commit=True)
    report_feed.land(late_report, report(4, id="r1", received_at=datetime(2029, 1, 1)))
    start_query().awaitTermination()
    assert collect_sorted_rows(warehouse.read(totals.DAILY_TOTALS)) == [
        (MONDAY, "Acme", 2, 105, 1, 5)
    ]


def test_correction_retracts_revenue_from_original_week(
    warehouse, report_feed, crash_and_resume
):
    def start_query():
        return totals.keep_weekly_top_titles(warehouse, report_feed.stream, n=1)

    report_feed.land(
        report(1),
        report(5, title="Amber", revenue=50),
        report(2, report_date=date(2019, 1, 1)),
    )
    start_query().awaitTermination()
    assert (MONDAY, 1, "Kiln", 100) in collect_sorted_rows(
        warehouse.read(totals.WEEKLY_TOP_TITLES)
    )
    corrections = [
        report(6, id="r1", report_date=NEXT_MONDAY),
        report(7, id="r2", report_date=NEXT_MONDAY),
    ]
    report_feed.land(*corrections, report(3, id="r5", revenue=999))
    crash_and_resume(start_query, totals.WEEKLY_TOP_TITLES)
    ranking = collect_sorted_rows(warehouse.read(totals.WEEKLY_TOP_TITLES))
    assert ranking == [(MONDAY, 1, "Amber", 50), (NEXT_MONDAY, 1, "Kiln", 200)]


def test_unmatched_report_expires_after_thirty_days(
    warehouse, report_feed, document_feed, crash_and_resume
):
    def start_query():
        return waiting_reports.match_reports(
            warehouse, report_feed.stream, document_feed.stream
        )

    deadline = report(1)["received_at"] + timedelta(hours=720)
    report_feed.land(
        *(
            report(row_no, title=title)
            for row_no, title in enumerate(["K.ILN", "Just", "Late", "Never"])
        )
    )
    document_feed.land(document(1, fetched_at=datetime(2001, 1, 1)), document(2))
    start_query().awaitTermination()
    assert collect_sorted_rows(waiting_reports.read_settled_reports(warehouse)) == [
        (0, 1, "ready")
    ]

    report_feed.land(
        report(0, title="K.ILN"), report(4, title="Never", received_at=deadline)
    )
    past_deadline = deadline + timedelta(microseconds=1)
    document_feed.land(
        document(3, title="Just", fetched_at=deadline),
        document(4, title="Late", fetched_at=past_deadline),
    )
    crash_and_resume(start_query, waiting_reports.WAITING_REPORTS)
    assert collect_sorted_rows(
        warehouse.read(waiting_reports.WAITING_REPORTS), "row_no"
    ) == [(4,)]

    waiting_reports.expire_waiting_reports(warehouse)
    expired = [(row_no, None, "expired") for row_no in (2, 3, 4)]
    assert collect_sorted_rows(waiting_reports.read_settled_reports(warehouse)) == [
        (0, 1, "ready"),
        (1, 3, "waited"),
        *expired,
    ]
    assert warehouse.read(waiting_reports.EXPIRED_REPORTS).count() == 3


def test_out_of_order_document_updates_match_results(
    warehouse, report_feed, document_feed, crash_and_resume
):
    def start_query():
        return waiting_reports.match_reports(
            warehouse, report_feed.stream, document_feed.stream
        )

    report_feed.land(report(1), report(2, title="Amber"), report(3, title="Never"))
    on_time_doc = document(2, title="Amber", fetched_at=datetime(2020, 3, 9))
    document_feed.land(
        document(1, title="Unrelated", fetched_at=datetime(2024, 1, 1)), on_time_doc
    )
    start_query().awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(waiting_reports.EXPIRED_REPORTS), "row_no"
    ) == [(1,), (3,)]
    document_feed.land(document(3), document(4, title="Amber"))
    crash_and_resume(start_query, waiting_reports.EXPIRED_REPORTS)
    match_results = collect_sorted_rows(waiting_reports.read_settled_reports(warehouse))
    assert match_results == [(1, 3, "ready"), (2, 4, "ready"), (3, None, "expired")]
    assert collect_sorted_rows(
        warehouse.read(waiting_reports.EXPIRED_REPORTS), "row_no"
    ) == [(3,)]


def test_skips_facts_loaded_by_another_job_between_runs(
    spark, warehouse, report_feed, monkeypatch
):
    dimensions.load_calendar(warehouse)
    dimensions.load_films(warehouse, documents(spark, document(1)))
    report_feed.land(report(1))
    loads.load_arriving_reports(warehouse, report_feed.stream).awaitTermination()
    report_feed.land(report(2))
    fail_next_write(monkeypatch, warehouse.table(model.FACT_REVENUE))
    with pytest.raises(StreamingQueryException, match="Crash"):
        loads.load_arriving_reports(warehouse, report_feed.stream).awaitTermination()
    load_facts(
        warehouse,
        to_staging_schema(reports(spark, report(2, revenue=2), report(3, revenue=3))),
    )
    report_feed.land(report(3), report(4))
    loads.load_arriving_reports(warehouse, report_feed.stream).awaitTermination()
    assert collect_sorted_rows(warehouse.facts, "revenue_id", "revenue") == [
        ("r1", 100),
        ("r2", 2),
        ("r3", 3),
        ("r4", 100),
    ]


@pytest.mark.parametrize(
    "job", ["facts", "daily totals", "top titles", "waiting reports"]
)
def test_rows_read_by_single_row_batch_do_not_grow_with_history(
    spark, warehouse, report_feed, document_feed, job
):
    dimensions.load_calendar(warehouse, date(2019, 1, 1), NEXT_MONDAY)
    dimensions.load_films(warehouse, documents(spark, document(1)))
    document_feed.land(document(1))
    start_query = {
        "facts": loads.load_arriving_reports,
        "daily totals": totals.keep_daily_totals,
        "top titles": totals.keep_weekly_top_titles,
        "waiting reports": lambda *args: waiting_reports.match_reports(
            *args, document_feed.stream
        ),
    }[job]

    def measure_rows_read(row_numbers):
        report_feed.land(
            *(
                report(row_no, report_date=MONDAY - timedelta(row_no % 400))
                for row_no in row_numbers
            )
        )
        with work_of(spark) as metrics:
            start_query(warehouse, report_feed.stream).awaitTermination()
        return metrics["read"]

    _, short_history_reads, _, long_history_reads = map(
        measure_rows_read, [range(400), [400], range(401, 4_000), [4_000]]
    )
    assert 0 < long_history_reads <= short_history_reads + 10


def test_missing_checkpoint_fails_instead_of_skipping_batches(
    spark, warehouse, report_feed, tmp_path
):
    report_feed.land(report(1))
    totals.keep_daily_totals(warehouse, report_feed.stream).awaitTermination()
    shutil.copytree(
        warehouse.folder, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    report_feed.land(report(2))
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        totals.keep_daily_totals(
            Warehouse(spark, tmp_path / "copy"), report_feed.stream
        ).awaitTermination()


def test_detects_duplicates_after_clock_moves_backwards(
    warehouse, report_feed, monkeypatch, tmp_path
):
    report_feed.land(report(1))
    totals.keep_daily_totals(warehouse, report_feed.stream).awaitTermination()
    report_feed.land(report(2, id="r1"))
    fail_next_write(monkeypatch, warehouse.table(totals.DAILY_TOTALS))
    with pytest.raises(StreamingQueryException, match="Crash"):
        totals.keep_daily_totals(warehouse, report_feed.stream).awaitTermination()

    # Backdate the pending batch in the offset log, then delete the checksum file that the edit invalidates.
    offset_file = tmp_path / "warehouse/_streams/daily_totals/offsets/1"
    offset_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1000", offset_file.read_text())
    )
    offset_file.with_name(".1.crc").unlink()
    totals.keep_daily_totals(warehouse, report_feed.stream).awaitTermination()
    assert collect_sorted_rows(warehouse.read(totals.DAILY_TOTALS), "reports") == [(1,)]


def test_micro_batch_size_estimate_enables_history_prefilter(
    spark, warehouse, report_feed
):
    history_df = spark.range(10**9).selectExpr("string(id) AS id")
    prefilter_applied = []

    def process_batch(_, batch_df):
        prefilter_applied.append(
            prefilter_by_keys(history_df, batch_df, ["id"]) is not history_df
        )

    report_feed.land(report(1))
    batches.start(
        to_staging_schema(report_feed.stream), warehouse, "sizes", process_batch
    ).awaitTermination()
    assert prefilter_applied == [True]


def test_stream_periodically_compacts_its_tables(warehouse, report_feed, monkeypatch):
    def append_batch(batch_warehouse, batch_df):
        batch_warehouse.append(REVENUE_REPORTS, batch_df)

    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    for row_no in range(3):
        report_feed.land(report(row_no))
        batches.start(
            report_feed.stream, warehouse, "archive", append_batch
        ).awaitTermination()
    table = warehouse.table(REVENUE_REPORTS)
    assert (len(table.paths()), collect_sorted_rows(table.read(), "row_no")) == (
        2,
        [(0,), (1,), (2,)],
    )
