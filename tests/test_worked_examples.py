"""Edge-case tests for reports and data quality checks, using hand-calculated expected results."""

from datetime import date, datetime
from math import log

import pytest

from reelmart.plans.catalog import JOBS
from tests.support import assert_same_rows, document, report, write_data_folder

GENRES = [(1, "Drama"), (2, "War")]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_data_folder(tmp_path, **tables)
    ).collect()


def facts(*rows):
    """Build fact rows from (movie_id, date_id, revenue[, theaters[, distribution_id]]) tuples."""
    columns = ("movie_id", "date_id", "revenue", "theaters", "distribution_id")
    return [
        dict(revenue_id=str(index), distribution_id=1) | dict(zip(columns, row))
        for index, row in enumerate(rows)
    ]


def january(day):
    return date(2020, 1, day)


def test_daily_chart_ranks_ties_equally_and_compares_only_to_nonzero_previous_day(run):
    rows = [
        (1, 20200101, 6, 2),
        (1, 20200101, 4, 3),
        (2, 20200101, 10),
        (3, 20200101, 0),
        (3, 19991231, 8),
    ]
    rows += [(1, 20200102, 5), (3, 20200102, 7), (2, 20200103, 1)]
    expected = [
        (january(1), 1, 10, 5, 1, None, 10),
        (january(1), 2, 10, None, 1, None, 10),
        (january(1), 3, 0, None, 3, None, 0),
        (january(2), 1, 5, None, 2, 0.5, 15),
        (january(2), 3, 7, None, 1, None, 7),
        (january(3), 2, 1, None, 1, None, 11),
    ]
    assert_same_rows(run("daily_chart", stored_revenue=facts(*rows)), expected)


def test_film_run_splits_only_when_gap_exceeds_thirty_days(run):
    rows = [
        (1, 20200101, 1, 4),
        (1, 20200101, 2, 5),
        (1, 20200107, 4, 8),
        (1, 20200108, 8),
        (1, 20200207, 16),
    ]
    expected = [
        (1, 1, january(1), date(2020, 2, 7), 4, 31, 7, 9),
        (1, 2, *[date(2020, 3, 9)] * 2, 1, 32, 32, None),
    ]
    assert_same_rows(
        run("film_run_summary", stored_revenue=facts(*rows, (1, 20200309, 32))),
        expected,
    )


def test_decay_fit_requires_fourteen_revenue_days_and_flat_run_has_no_half_life(run):
    halving_rows = [
        (1, 20200101, 0),
        *((1, 20200102 + 2 * step, 2 ** (20 - step)) for step in range(14)),
    ]
    flat_rows = [
        (movie_id, 20200101 + day, 5)
        for movie_id, days in [(2, 14), (3, 13)]
        for day in range(days)
    ]
    expected = [(1, 14, 20 * log(2), -log(2) / 2, 2.0), (2, 14, log(5), 0.0, None)]
    assert_same_rows(
        run("fit_revenue_decay", stored_revenue=facts(*halving_rows, *flat_rows)),
        expected,
    )


def test_market_share_ranks_ties_equally_and_is_null_for_zero_revenue_year(run):
    rows = [
        (1, 20200101, 1),
        (2, 20200101, 3),
        (1, 20200101, 4, 1, 2),
        (1, 20200101, 2, 1, 3),
        (1, 20210101, 0),
    ]
    actual = run(
        "distributor_market_share",
        stored_revenue=facts(*rows, (1, 20200101, 99, 1, 9)),
        stored_distributors=[(1, "A"), (2, "-"), (3, "C")],
    )
    expected = [
        (2020, "A", 4, 2, 0.4, 1),
        (2020, "-", 4, 1, 0.4, 1),
        (2020, "C", 2, 1, 0.2, 3),
    ]
    assert_same_rows(actual, [*expected, (2021, "A", 0, 1, None, 1)])


def test_genre_allocation_splits_evenly_and_keeps_revenue_without_genre(run):
    actual = run(
        "genre_revenue_allocated",
        stored_revenue=facts((1, 20200101, 5), (2, 20200101, 10), (3, 20200101, 7)),
        stored_genres=GENRES,
        stored_film_genres=[(1, 1), (1, 2), (2, 1), (2, 9), (3, 9)],
    )
    assert_same_rows(
        actual, [(2020, "Drama", 15, 12.5), (2020, "War", 5, 2.5), (2020, None, 7, 7.0)]
    )


def test_monthly_trend_fills_missing_months_and_compares_year_over_year(run):
    fact_rows = facts(
        (1, 20200131, 10), (1, 20210101, 25), (1, 20210201, 1), (2, 20250101, 9)
    )
    actual = run(
        "monthly_revenue_trend",
        stored_revenue=fact_rows,
        stored_genres=GENRES,
        stored_film_genres=[(1, 1)],
    )
    expected = [
        ("Drama", date(2020, month, 1), 10 if month == 1 else 0, 10, None)
        for month in range(1, 13)
    ]
    expected += [
        ("Drama", date(2021, 1, 1), 25, 25, 2.5),
        ("Drama", date(2021, 2, 1), 1, 26, None),
    ]
    assert_same_rows(actual, expected)


def test_report_is_late_from_eighth_day_and_quantiles_are_exact(run):
    arrivals = enumerate(datetime(2020, 1, 1 + delay, 23) for delay in (0, 1, 7, 8))
    rows = [
        report(row_no, report_date=january(1), received_at=ts)
        for row_no, ts in arrivals
    ]
    assert run("feed_timeliness", revenue_reports=rows + rows[-1:]) == [
        ("Acme", 4, 1, 1, 8, 8)
    ]


def test_canonical_distributor_name_prefers_stored_then_most_frequent_spelling(run):
    names = ["ACME", "ACME", "b.", "b.", "B", "Solo"]
    reports = [report(row_no, distributor=name) for row_no, name in enumerate(names)]
    actual = run(
        "distributor_spelling_variants",
        revenue_reports=reports,
        stored_distributors=[(1, "Acme")],
    )
    expected = [
        ("ACME", False, 2, "Acme"),
        ("Acme", True, 0, "Acme"),
        ("B", False, 1, "b."),
        ("b.", False, 2, "b."),
    ]
    assert_same_rows(actual, expected)


def test_gaps_are_reported_only_within_film_run(run):
    fact_rows = facts(
        (1, 20200101, 9),
        (1, 20200102, 8),
        (1, 20200104, 4),
        (1, 20200203, 2),
        (1, 20200305, 1),
    )
    expected = [(1, january(3), 1, 6.0), (1, january(5), 29, 87.0)]
    assert_same_rows(run("reporting_gaps", stored_revenue=fact_rows), expected)


def test_revenue_outliers_must_differ_from_baseline_by_more_than_tenfold(run):
    revenue_by_movie = {1: 1_000, 2: 1_001, 3: 10, 4: 9}
    rows = [
        (movie_id, 20200101 + day, revenue if day == 3 else 100)
        for movie_id, revenue in revenue_by_movie.items()
        for day in range(7)
    ]
    expected = [(2, january(4), 1_001, 100), (4, january(4), 9, 100)]
    assert_same_rows(run("suspect_takings", stored_revenue=facts(*rows)), expected)


def test_ratings_are_exploded_and_only_well_formed_scores_are_normalized(run):
    scores = {"7.5/10": 75.0, "120%": 120.0, "1/0": None, " 5%": None, "B+": None}
    rated_doc = document(
        1,
        ratings=[
            *({"rating_source": "s", "rating_value": value} for value in scores),
            None,
        ],
    )
    expected = [
        (1, position, "s", *score) for position, score in enumerate(scores.items())
    ]
    expected += [
        (1, 5, None, None, None),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]
    assert_same_rows(
        run(
            "ratings_long",
            film_documents=[rated_doc, rated_doc, document(2, ratings=[]), document(3)],
        ),
        expected,
    )


def test_correlation_requires_three_films_with_revenue(run):
    docs = [
        document(movie_id, title=f"F.{movie_id}", imdb_rating=f"{movie_id}.0")
        for movie_id in range(1, 5)
    ]
    actual = run(
        "ratings_vs_revenue",
        film_documents=[*docs, document(9, title="f1", imdb_rating="N/A")],
        stored_films=[(movie_id, f"f{movie_id}", "2019") for movie_id in range(1, 5)],
        stored_revenue=facts(
            (1, 20200101, 1_000),
            (2, 20200101, 100),
            (3, 19000101, 10),
            (4, 20200101, 0),
        ),
        stored_genres=GENRES,
        stored_film_genres=[(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (4, 2)],
    )
    assert_same_rows(actual, [("Drama", 3, 2.0, -1.0), ("War", 2, 1.5, None)])


def test_reconciliation_tolerates_exactly_five_percent_difference(run):
    actual = run(
        "reconcile_box_office",
        film_documents=[
            document(1, box_office="$9"),
            document(2, box_office="$1,000"),
            document(3, box_office="N/A"),
        ],
        stored_films=[
            *((movie_id, "kiln", "2019") for movie_id in range(1, 5)),
            (5, "Kiln", "1990"),
        ],
        stored_revenue=facts(
            (1, 20200101, 1_050), (2, 20200101, 950), (3, 20200101, 949)
        ),
    )
    expected = [
        (1, 1_050, 50, "agrees"),
        (2, 950, -50, "agrees"),
        (3, 949, -51, "differs"),
        (4, 0, -1_000, "no_facts"),
    ]
    assert_same_rows(
        actual, [(movie_id, 2, 1_000, *rest) for movie_id, *rest in expected]
    )


def test_reverting_to_earlier_values_creates_new_version(run):
    jan_1, jan_2, jan_3 = (datetime(2020, 1, day) for day in (1, 2, 3))
    fetches = enumerate([(jan_1, None), (jan_2, None), (jan_3, "R"), (jan_3, None)])
    docs = [
        document(doc_no, imdb_id="tt1", fetched_at=ts, rated=rated)
        for doc_no, (ts, rated) in fetches
    ]
    actual = run(
        "film_attribute_history",
        film_documents=[*docs, docs[2], document(9, imdb_id="N/A")],
    )
    versions = [
        (row.version_no, row.rated, row.valid_from, row.valid_to, row.is_current)
        for row in actual
    ]
    expected = [
        (1, None, jan_1, jan_3, False),
        (2, "R", jan_3, jan_3, False),
        (3, None, jan_3, None, True),
    ]
    assert_same_rows(versions, expected)


def test_column_profile_includes_duplicates_and_measures_length_in_code_points(run):
    docs = [
        document(doc_no, plot=plot)
        for doc_no, plot in enumerate(["N/A", "n/a", "", "🎈🎈🎈🎈", None])
    ]
    profile = {
        name: tuple(counts)
        for name, *counts in run(
            "staging_column_profile", film_documents=docs + docs[:1]
        )
    }
    assert (len(profile), profile["plot"], profile["dvd"]) == (
        24,
        (1, 3, 4, 4),
        (6, 0, 0, None),
    )


def test_title_matching_two_distinct_films_is_ambiguous(run):
    actual = run(
        "ambiguous_film_titles",
        stored_films=[(1, "Kiln", "2019"), (2, "Amber", "2019")],
        film_documents=[
            document(1, title="K.iln", release_year=None),
            document(2, title="Amber."),
        ],
        revenue_reports=[
            report(1),
            report(1),
            report(2, revenue=None),
            report(3, title="kiln"),
        ],
    )
    assert actual == [("Kiln", 2, 1, 2, 100)]


def test_enrichment_backlog_is_ordered_by_pending_revenue_then_title(run):
    titles = [
        ("B.", 60),
        (" b", 40),
        ("A", 100),
        ("Z", 101),
        ("C", None),
        ("KILN", 999),
        ("amber", 999),
        (None, 999),
    ]
    reports = [
        report(row_no, title=title, revenue=revenue)
        for row_no, (title, revenue) in enumerate(titles)
    ]
    film_tables = dict(film_documents=[document(1)], stored_films=[(1, "Amber")])
    actual = run("enrichment_backlog", revenue_reports=reports * 2, **film_tables)
    assert_same_rows(
        actual,
        [
            ("z", "Z", 1, 101, 1),
            ("a", "A", 1, 100, 2),
            ("b", "B.", 2, 100, 3),
            ("c", "C", 1, 0, 4),
        ],
    )


def test_person_name_variants_are_grouped_case_sensitively_per_role(run):
    actual = run(
        "person_spelling_variants",
        stored_people=[
            (4, "A. Bel", "actor"),
            (2, "A Bel ", "actor"),
            (3, "a bel", "actor"),
            (1, "A Bel", "writer"),
        ],
        stored_credits=[
            (1, 2, "actor"),
            (1, 4, "actor"),
            (2, 4, "actor"),
            (3, 4, "writer"),
        ],
    )
    assert_same_rows(
        actual, [("actor", 2, "A Bel ", 2, 2), ("actor", 4, "A. Bel", 2, 2)]
    )


def test_director_actor_pairs_require_two_films_and_exclude_placeholder_names(run):
    actor_credits = [
        (movie_id, actor_id, "actor") for movie_id in (1, 2, 3) for actor_id in (1, 3)
    ]
    actual = run(
        "director_actor_pairs",
        stored_people=[
            (1, "Vale", "director"),
            (1, "Vale", "actor"),
            (2, "Once", "actor"),
            (3, "N/A", "actor"),
        ],
        stored_credits=[
            (1, 1, "director"),
            (2, 1, "director"),
            (1, 2, "actor"),
            *actor_credits,
        ],
        stored_revenue=facts((1, 20200101, 5), (1, 20200102, 6), (3, 20200101, 99)),
    )
    assert actual == [(1, 1, "Vale", "Vale", 2, 11)]


def test_uniqueness_check_flags_duplicate_or_already_stored_revenue_ids(run):
    reports = [
        report(1),
        report(1),
        report(2, id="0"),
        report(3),
        report(5, id="x"),
        report(4, id="x", revenue=None),
    ]
    reports += [report(6, id=None)] * 2
    actual = run(
        "check_revenue_id_unique",
        revenue_reports=reports,
        stored_revenue=facts(*[(1, 20200101, 7)] * 2),
    )
    assert_same_rows(
        actual, [("r1", 2, False, 1, 1), ("0", 1, True, 2, 2), ("x", 2, False, 1, 4)]
    )


def test_detects_duplicate_bridge_pairs_within_list_or_across_title_variants(run):
    docs = [
        document(1, genre="War, W.ar,\tWar, war", actors="A,,"),
        document(2, title=" KILN.", actors="A"),
    ]
    actual = run(
        "check_bridge_pairs_unique",
        film_documents=[*docs, document(3, title=None, writer="B,B")],
    )
    assert_same_rows(
        actual,
        [
            ("genre", "kiln", "War", 2, 1),
            ("actor", "kiln", "A", 2, 2),
            ("actor", "kiln", "", 2, 1),
        ],
    )


def test_report_resolves_to_latest_release_as_of_report_date(run):
    release_dates = ["2 Jan 2020", "02 Jan 2020", "10 Jan 2020", "30 Feb 2020"]
    films = [
        (movie_id, "Kiln", str(movie_id), None, day)
        for movie_id, day in enumerate(release_dates, start=1)
    ]
    reports = [report(day, report_date=january(day)) for day in (1, 9, 9, 10)]
    reports += [
        report(20, title="Amber", revenue=None),
        report(21, report_date=None),
        report(22, title="Solo"),
    ]
    actual = run(
        "resolve_remake_reports",
        revenue_reports=reports,
        stored_films=[*films, (5, "Amber"), (6, "Solo")],
        film_documents=[document(1, title="A.mber")],
    )
    expected = [
        (1, 2, "preview", january(2)),
        (9, 2, "released", january(2)),
        (10, 3, "released", january(10)),
    ]
    assert_same_rows(
        actual,
        [
            *((*row, True, 100) for row in expected),
            (20, 7, "undated", None, False, None),
        ],
    )
