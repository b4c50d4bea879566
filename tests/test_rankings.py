"""Tests for dashboard queries on a four-film star schema. The SQL injection payloads are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from reelmart.analytics import rankings
from reelmart.sources.snapshot import Snapshot
from tests.support import get_physical_plan, collect_sorted_rows, write_data_folder


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    revenue_rows = [
        (1, 20160101, 100),
        (2, 20171231, 150),
        (3, 20160101, 50),
        (4, 20160101, 999),
        (1, 20160230, 999),
    ]
    folder = write_data_folder(
        tmp_path_factory.mktemp("stored"),
        stored_revenue=[
            (str(i), movie_id, date_id, 1, revenue, 1)
            for i, (movie_id, date_id, revenue) in enumerate(revenue_rows)
        ],
        stored_films=[(1, "Kiln"), (2, "Amber"), (3, "Amber"), (4, "No genre")],
        stored_genres=[(1, "Drama"), (2, "Children's"), (3, "")],
        stored_film_genres=[(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)],
    )
    return Snapshot(spark, folder)


def test_revenue_is_counted_per_genre_unless_count_once_is_set(star):
    assert collect_sorted_rows(rankings.top_movies(star)) == [
        (1, "Kiln", 300),
        (2, "Amber", 200),
    ]
    assert collect_sorted_rows(rankings.top_movies(star, count_once=True)) == [
        (1, "Amber", 200),
        (2, "Kiln", 100),
    ]


def test_ranking_breaks_ties_by_name_and_limits_to_n(star):
    assert collect_sorted_rows(rankings.top_genres(star, n=2)) == [
        (1, "Drama", 300),
        (2, "", 100),
    ]


def test_filter_values_are_treated_as_literals(star):
    assert collect_sorted_rows(rankings.top_movies(star, "Children's")) == [
        (1, "Kiln", 100)
    ]
    assert rankings.top_movies(star, "x' OR '1' = '1").isEmpty()


def test_precomputed_rankings_match_direct_queries(star):
    precomputed_rows = collect_sorted_rows(rankings.build_all_rankings(star))
    for genre, year in [("All", "2016"), ("Drama", "All"), ("Drama", "2017")]:
        for ranking, ranking_fn in [
            ("movies", rankings.top_movies),
            ("genres", rankings.top_genres),
        ]:
            assert [
                row[3:] for row in precomputed_rows if row[:3] == (ranking, genre, year)
            ] == collect_sorted_rows(ranking_fn(star, genre, year))


def test_ranking_prunes_columns_and_pushes_down_filters(star):
    plan = get_physical_plan(rankings.top_movies(star, "Drama", 2016))
    assert "struct<movie_id:bigint,date_id:int,revenue:bigint>" in plan
    assert "GreaterThanOrEqual(date_id,20160101)" in plan
    assert "EqualTo(genre_name,Drama)" in plan
    assert "TakeOrderedAndProject" in plan


def test_sql_parameters_prevent_injection(star):
    statement = "SELECT genre_id FROM Dim_Genre WHERE genre_name = :name"
    assert collect_sorted_rows(star.sql(statement, {"name": "Children's"})) == [(2,)]
    assert collect_sorted_rows(star.sql(statement, {"name": "x' OR true --"})) == []


def test_failing_statement_raises_original_error(star):
    with pytest.raises(AnalysisException, match="no_such_column"):
        star.sql("SELECT no_such_column FROM dim_date")


def test_sql_resolves_files_and_dataframe_arguments_by_name(spark, star):
    statement = "SELECT title FROM stored_films JOIN picked ON movie_id = id"
    assert collect_sorted_rows(star.sql(statement, picked=spark.range(2))) == [
        ("Kiln",)
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO dim_genre VALUES (1, 'Drama')",
        "INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM one",
        "FROM dim_genre INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT *",
        "EXECUTE IMMEDIATE \"INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT 1\"",
        "CREATE TABLE copied USING parquet LOCATION '{folder}' AS SELECT 1",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_sql_rejects_writes_that_bypass_validation(warehouse, tmp_path, statement):
    with pytest.raises(AnalysisException):
        warehouse.sql(statement.format(folder=tmp_path / "written"))
    assert not (tmp_path / "written").exists()
