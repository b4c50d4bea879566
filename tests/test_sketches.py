"""Tests that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from reelmart.analytics import sketches
from reelmart.operators.summaries import estimate_frequent_items
from reelmart.plans import analysis
from tests.awkward import generate_edge_case_tables
from tests.support import (
    data_folder,
    report,
    reports,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return data_folder("sf0.1")
    tables = generate_edge_case_tables(seed=2) if request.param == "awkward" else {}
    return write_data_folder(tmp_path_factory.mktemp(request.param), **tables)


def test_approx_distinct_titles(spark, folder):
    statement = """
        SELECT distributor, year(report_date), count(DISTINCT title) FROM revenue_reports
        WHERE title IS NOT NULL AND distributor IS NOT NULL AND report_date IS NOT NULL
        GROUP BY CUBE (distributor, year(report_date)) HAVING count(*) > 0"""
    exact_counts = {
        (distributor, year): title_count
        for distributor, year, title_count in run_sql(folder, statement)[1]
    }
    estimates = collect_sorted_rows(analysis.approx_distinct_titles(spark, folder))
    assert len(estimates) == len(exact_counts)
    for level, distributor, year, title_count in estimates:
        grouping_keys = [
            name
            for name, value in [("distributor", distributor), ("year", year)]
            if value is not None
        ]
        assert level == ("_".join(grouping_keys) or "all")
        assert title_count == pytest.approx(
            exact_counts[distributor, year], rel=0.05, abs=2
        )


def test_new_batches_merge_with_stored_sketches(spark, warehouse):
    table = warehouse.table(sketches.TITLE_SKETCHES)
    sketches.append_title_sketches(
        table, reports(spark, report(1), report(2, title=""))
    )
    sketches.append_title_sketches(
        table,
        reports(spark, report(1), report(3, title="B", report_date=date(2021, 1, 1))),
    )
    estimates_df = sketches.estimate_distinct_titles(table.read()).where(
        "distributor IS NULL"
    )
    assert collect_sorted_rows(estimates_df, "report_year", "titles") == [
        (None, 3),
        (2020, 2),
        (2021, 1),
    ]


def test_approx_revenue_quantiles(spark, folder):
    statement = """
        SELECT year(report_date), list_sort(list(revenue / theaters)) FROM revenue_reports
        WHERE report_date IS NOT NULL AND revenue IS NOT NULL AND theaters > 0 GROUP BY ALL"""
    values_by_year = dict(run_sql(folder, statement)[1])
    estimates = collect_sorted_rows(analysis.approx_revenue_quantiles(spark, folder))
    assert [row[:2] for row in estimates] == [
        (year, percentile)
        for year in sorted(values_by_year)
        for percentile in (50, 90, 99)
    ]
    for year, percentile, count, estimate in estimates:
        values = values_by_year[year]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * count
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * count


def test_approx_frequent_keys(spark, folder):
    frequent_keys = collect_sorted_rows(analysis.approx_frequent_keys(spark, folder))
    for column in ("title", "distributor"):
        statement = f"SELECT {column}, count(*) FROM revenue_reports WHERE {column} IS NOT NULL GROUP BY ALL"
        exact_counts = dict(run_sql(folder, statement)[1])
        total = sum(exact_counts.values())
        estimates = {
            value: count for name, value, count in frequent_keys if name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.005 * total
        } <= estimates.keys()
        for value, count in estimates.items():
            assert (
                exact_counts[value] >= 0.004 * total
                and abs(count - exact_counts[value]) <= 0.001 * total
            )


def test_sketches_merge_in_two_level_tree_aggregation(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id % 2 AS side", "IF(id % 3 = 0, -1, id) AS value"
    )
    frequent_items = collect_sorted_rows(
        estimate_frequent_items(df, ["side"], "value", n=1, fan_in=2)
    )
    assert frequent_items == [
        (side, 30_000, -1, pytest.approx(10_000, abs=12)) for side in (0, 1)
    ]
