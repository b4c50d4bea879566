from datetime import date, datetime

import pytest

from reelmart import model
from reelmart.loads import bridges, checks, dimensions, facts
from reelmart.model import ACTORS, FACT_REVENUE, GENRES, MultiValuedAttribute
from reelmart.operators.constraints import ConstraintViolation
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Delivery
from reelmart.warehouse import Warehouse
from tests.support import (
    Crash,
    fail_next_write,
    document,
    documents,
    make_df,
    report,
    reports,
    collect_sorted_rows,
    new_session,
    work_of,
    write_data_folder,
)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = write_data_folder(
        tmp_path_factory.mktemp("stored"),
        stored_films=[(3, "Kiln", "1990"), (7, "Kiln", "2019"), (5, "Dr Vale", "2019")],
        stored_distributors=[(4, "Acme")],
        stored_genres=[(2, "Drama")],
        stored_revenue=[("old", 3, 20100101, 4, 50, None)],
    )
    return Snapshot(spark, folder)


@pytest.fixture
def star(stored):
    return stored.copy(
        [
            model.DIM_DATE,
            model.DIM_MOVIES,
            model.DIM_DISTRIBUTION,
            GENRES.dimension,
            FACT_REVENUE,
        ]
    )


def make_staged_df(spark, *rows):
    return facts.to_staging_schema(reports(spark, *rows))


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("new", 3, 20100101, 4, None, 1)], "lack a value"),
        ([("old", 3, 20100101, 4, 1, 1)], r"repeated \(revenue_id\)"),
        ([("new", 3, 20100101, 4, 1, 1)] * 2, r"repeated \(revenue_id\)"),
        ([("new", 9, 20100230, 9, 1, 1)], "dim_movies.*dim_date.*dim_distribution"),
    ],
)
def test_constraint_violation_rejects_entire_fact_batch(spark, star, rows, complaint):
    with pytest.raises(ConstraintViolation, match=complaint):
        star.append(
            FACT_REVENUE,
            make_df(
                spark, FACT_REVENUE.ddl, [("sound", 3, 20100101, 4, 1, None), *rows]
            ),
        )
    assert collect_sorted_rows(star.facts, "revenue_id") == [("old",)]


def test_rejects_duplicate_member_name(spark, star):
    with pytest.raises(ConstraintViolation, match="Drama"):
        star.append(
            GENRES.dimension, make_df(spark, GENRES.dimension.ddl, [(9, "Drama")])
        )


def test_new_films_and_versions_get_surrogate_keys_after_current_max(spark, star):
    documents_df = documents(
        spark,
        document(1),
        document(2, runtime="98 min"),
        document(3, title="A.B "),
        document(4, title=None),
    )
    inserted_df = dimensions.load_films(star, documents_df)
    assert collect_sorted_rows(inserted_df, "movie_id", "title", "runtime") == [
        (8, "AB ", None),
        (9, "Kiln", "98 min"),
    ]
    assert collect_sorted_rows(star.read(dimensions.UNTITLED_DOCUMENTS), "doc_no") == [
        (4,)
    ]
    assert dimensions.load_films(star, documents_df).isEmpty()


def test_load_distributors_skips_nulls(spark, star):
    reports_df = reports(
        spark, report(1), report(2, distributor=None), report(3, distributor="acme")
    )
    assert collect_sorted_rows(dimensions.load_distributors(star, reports_df)) == [
        (5, "acme")
    ]


def test_bridge_links_each_name_variant_to_each_film_with_same_title_once(spark, star):
    documents_df = documents(
        spark,
        document(1, actors="A. Bel, A. Bel"),
        document(2, title=None, actors="A Bel"),
    )
    (bridge_df,) = bridges.load_dimensions_and_bridges(star, documents_df, [ACTORS])
    assert collect_sorted_rows(star.read(ACTORS.dimension)) == [
        (1, "A Bel"),
        (2, "A. Bel"),
    ]
    assert collect_sorted_rows(bridge_df) == [(3, 1), (3, 2), (7, 1), (7, 2)]


def test_multi_valued_attribute_supports_custom_separator_and_placeholders(
    spark, warehouse
):
    countries = MultiValuedAttribute(
        "country", "country", separator="|", placeholders=("?",)
    )
    documents_df = documents(spark, document(1, country="U.K. | ? |Kaldor, North"))
    assert collect_sorted_rows(
        bridges.load_title_list(warehouse, documents_df, countries)
    ) == [("kiln", 1), ("kiln", 2)]
    assert bridges.load_title_list(warehouse, documents_df, countries).isEmpty()
    assert collect_sorted_rows(warehouse.read(countries.dimension)) == [
        (1, "Kaldor, North"),
        (2, "U.K."),
    ]


def test_yearly_loads_preserve_existing_keys_and_are_idempotent(spark, warehouse):
    year_end = datetime(2019, 12, 31, 23, 59, 59, 999_999)
    documents_df = documents(
        spark,
        document(1, actors="B, A"),
        document(2, actors="C, B", fetched_at=year_end),
    )
    inserted_df = dimensions.load_members_by_year(warehouse, documents_df, ACTORS)
    assert collect_sorted_rows(inserted_df) == [
        (1, "B", 2019),
        (2, "C", 2019),
        (3, "A", 2020),
    ]
    assert dimensions.load_members_by_year(warehouse, documents_df, ACTORS).isEmpty()


def test_calendar_is_loaded_once_and_only_extended_explicitly(spark, warehouse):
    dimensions.load_calendar(warehouse, date(2020, 2, 27), date(2020, 2, 28))
    dimensions.load_calendar(warehouse)
    reports_df = reports(spark, report(1), report(2, report_date=None))
    assert collect_sorted_rows(
        dimensions.extend_calendar(warehouse, reports_df), "date_id"
    ) == [(20200229,), (20200301,), (20200302,)]
    assert dimensions.extend_calendar(warehouse, reports_df).isEmpty()


def test_every_report_is_loaded_or_quarantined_exactly_once(spark, star):
    staged_df = make_staged_df(
        spark,
        report(1, id=None, revenue=None),
        report(2, id="old", revenue=None),
        report(3, id="a", revenue=None),
        report(4, report_date=date(1999, 12, 31)),
        report(5, distributor=None),
        report(6, title="Dr. Vale"),
        *[report(7, id="a", revenue=-1, theaters=None), report(8, id="a")] * 2,
    )
    facts.load_facts(star, staged_df)
    expected = [("a", 7, 20200302, 4, -1, None), ("old", 3, 20100101, 4, 50, None)]
    assert collect_sorted_rows(star.facts) == expected
    assert collect_sorted_rows(
        star.read(facts.REJECTED_REPORTS), "row_no", "reason"
    ) == [
        (1, "no_id"),
        (2, "already_stored"),
        (3, "no_revenue"),
        (4, "no_date"),
        (5, "no_distributor"),
        (6, "no_film"),
        (8, "repeated_id"),
    ]
    facts.load_facts(star, staged_df)
    assert collect_sorted_rows(star.facts) == expected


def test_quarantined_reports_are_recovered_once_their_film_is_known(spark, star):
    rejected_reports = [
        report(1, title="Amber"),
        report(2, title=" dr. vale"),
        report(3, title="Amber", revenue=None),
    ]
    facts.load_facts(star, make_staged_df(spark, *rejected_reports))
    dimensions.load_films(star, documents(spark, document(1, title="Amber")))
    assert collect_sorted_rows(
        facts.retry_quarantine(star), "revenue_id", "movie_id"
    ) == [("r1", 8)]
    assert collect_sorted_rows(
        facts.retry_quarantine(star, forgiving_titles=True), "revenue_id", "movie_id"
    ) == [("r2", 5)]
    assert collect_sorted_rows(
        star.read(facts.REJECTED_REPORTS), "row_no", "reason"
    ) == [(3, "no_revenue")]


def test_large_load_and_retry_avoid_full_shuffle(spark, star):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"})
    warehouse = Warehouse(session, star.folder)
    row_count = 10_000
    edge_cases = [
        report(1, id="a", title="Amber"),
        report(2, id="a", title="Amber", revenue=2),
        report(3, id="old"),
    ]
    edge_cases += [
        report(4, id=None),
        report(5, id="b", title="Amber"),
        report(6, id="b"),
        report(7, id="b"),
    ]
    # Generate long synthetic titles that match no film and don't compress.
    title_expr = (
        "concat_ws(' ', transform(sequence(1, 16), n -> md5(concat(id, '/', n))))"
    )
    unmatched_df = session.range(100, 100 + row_count).selectExpr(
        "''",
        "id",
        "sha2(string(id), 256)",
        "DATE'2020-03-02'",
        title_expr,
        "100L",
        "1",
        "'Acme'",
    )
    input_df = make_staged_df(
        session,
        *edge_cases,
        *edge_cases,
        report(8),
        report(9, title="Amber"),
        report(10, id=None),
    ).union(unmatched_df)
    staged_df = warehouse.replace(model.STG_REVENUES, input_df)

    with work_of(session) as load_metrics:
        facts.load_facts(warehouse, staged_df)
    dimensions.load_films(warehouse, documents(session, document(1, title="Amber")))
    with work_of(session) as retry_metrics:
        recovered_df = facts.retry_quarantine(warehouse)

    assert collect_sorted_rows(recovered_df, "revenue_id", "revenue") == [
        ("a", 100),
        ("r9", 100),
    ]
    assert collect_sorted_rows(warehouse.facts, "revenue_id") == [
        ("a",),
        ("b",),
        ("old",),
        ("r8",),
        ("r9",),
    ]
    assert collect_sorted_rows(
        warehouse.read(facts.REJECTED_REPORTS), "row_no", "reason"
    ) == [
        (2, "repeated_id"),
        (3, "already_stored"),
        (4, "no_id"),
        (5, "already_stored"),
        (7, "repeated_id"),
        (10, "no_id"),
        *((row_no, "no_film") for row_no in range(100, 100 + row_count)),
    ]
    assert (
        load_metrics["shuffled_bytes"] < 100 * row_count
        and retry_metrics["shuffled_bytes"] < 100 * row_count
    )


def test_later_loads_neither_drop_nor_duplicate_quarantined_rows(spark, star):
    facts.load_facts(
        star.for_delivery(Delivery("monday")),
        make_staged_df(spark, report(9, id="a", title="Amber", revenue=9)),
    )
    next_batch_df = make_staged_df(
        spark,
        report(1, id="a", title="Amber"),
        report(2),
        report(3, id="r2"),
        report(4, id=None),
    )
    for _ in range(2):
        facts.load_facts(star, next_batch_df)
        assert collect_sorted_rows(
            star.table(facts.REJECTED_REPORTS).read(audit=True),
            "row_no",
            "reason",
            "delivery",
        ) == [
            (1, "no_film", None),
            (3, "repeated_id", None),
            (4, "no_id", None),
            (9, "no_film", "monday"),
        ]
    dimensions.load_films(star, documents(spark, document(1, title="Amber")))
    assert collect_sorted_rows(
        facts.retry_quarantine(star), "revenue_id", "revenue"
    ) == [("a", 9)]


def test_load_scans_existing_ids_once(spark, star):
    star.append(
        FACT_REVENUE,
        make_df(
            spark,
            FACT_REVENUE.ddl,
            [(str(n), 3, 20100101, 4, 1) for n in range(200_000)],
        ),
    )
    with work_of(spark) as metrics:
        facts.load_facts(star, make_staged_df(spark, report(1)))
    assert 200_000 < metrics["read"] < 300_000


def test_delivery_rollback_promotes_earliest_valid_duplicate(spark, star, monkeypatch):
    deliveries = {
        "bad": [
            report(1, id="a"),
            report(2, id="b"),
            report(3, id="c"),
            report(4, id="a"),
            report(5, title="Amber"),
        ],
        "next": [
            report(8, id="a", revenue=None),
            report(9, id="a", revenue=9),
            report(3, id="c"),
        ],
        "last": [
            report(1, id="a", revenue=1),
            report(2, id="b", title="Amber"),
            report(3, id="old"),
        ],
    }
    for name, rows in deliveries.items():
        facts.load_facts(
            star.for_delivery(Delivery(name)), make_staged_df(spark, *rows)
        )
    facts_before = collect_sorted_rows(star.facts)
    fail_next_write(monkeypatch, star.table(FACT_REVENUE))
    with pytest.raises(Crash):
        facts.roll_back_delivery(star, "bad")
    assert collect_sorted_rows(star.facts) == facts_before

    changes = [
        ("a", "replaced", 1, 100, 9, 9),
        ("b", "removed", 2, 100, None, None),
        ("c", "replaced", 3, 100, 3, 100),
    ]
    assert collect_sorted_rows(facts.roll_back_delivery(star, "bad")) == changes
    assert collect_sorted_rows(star.facts, "revenue_id", "revenue") == [
        ("a", 9),
        ("c", 100),
        ("old", 50),
    ]
    version = star.table(FACT_REVENUE).version
    assert (
        facts.roll_back_delivery(star, "bad").isEmpty()
        and star.table(FACT_REVENUE).version == version
    )
    dimensions.load_films(star, documents(spark, document(1, title="Amber")))
    assert collect_sorted_rows(facts.retry_quarantine(star), "revenue_id") == [("b",)]


def test_control_totals_detect_missing_report(spark):
    loaded_df = make_df(spark, FACT_REVENUE.ddl, [dict(revenue=100)])
    staged_df = make_staged_df(spark, report(1), report(1), report(2, revenue=7))
    totals_df = checks.compute_control_totals(
        staged_df, loaded_df, facts.REJECTED_REPORTS.empty(spark)
    )
    assert collect_sorted_rows(totals_df) == [
        ("delivered", 2, 107),
        ("loaded", 1, 100),
        ("unaccounted", 1, 7),
    ]


def test_orphan_rows_are_recorded_and_fail_strict_check(spark, warehouse, tmp_path):
    tables = dict(
        stored_films=[(1, "Kiln")],
        stored_genres=[(2, "N/A")],
        stored_film_genres=[(1, 2)],
    )
    snapshot = Snapshot(spark, write_data_folder(tmp_path, **tables))
    orphan_table = warehouse.table(checks.ORPHAN_ROWS)
    checks.check_foreign_keys(snapshot, orphan_table, purged_names=(), strict=True)
    with pytest.raises(ConstraintViolation):
        checks.check_foreign_keys(snapshot, orphan_table, strict=True)
    assert collect_sorted_rows(orphan_table.read(), "child_column", "child_row") == [
        ("genre_id", '{"movie_id":1,"genre_id":2}')
    ]
