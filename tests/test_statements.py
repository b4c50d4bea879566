import pytest
from pyspark.errors import AnalysisException

from reelmart import model
from reelmart.loads.statements import execute, execute_statements
from reelmart.operators.constraints import ConstraintViolation
from reelmart.sources.snapshot import Snapshot
from tests.support import collect_sorted_rows, write_data_folder

TABLES = [
    model.DIM_DATE,
    model.DIM_MOVIES,
    model.DIM_DISTRIBUTION,
    model.FACT_REVENUE,
    model.GENRES.dimension,
]


@pytest.fixture
def star(spark, tmp_path):
    folder = write_data_folder(
        tmp_path,
        stored_revenue=[
            ("a", 1, 20100131, 1, 10, 5),
            ("orphan", 9, 20100101, 1, 20, None),
        ],
        stored_films=[(1, "Kiln"), (2, "Amber")],
        stored_distributors=[(1, "Acme")],
        stored_genres=[(1, "Drama"), (2, "War")],
    )
    return Snapshot(spark, folder).copy(TABLES)


def test_failed_statements_leave_tables_unchanged_and_do_not_abort_batch(star):
    rows_before = [collect_sorted_rows(star.read(spec)) for spec in TABLES[1:]]
    expected_failures = {
        "UPDATE fact_revenue SET revenue = nullif(revenue, 20)": (2, "lack a value"),
        "UPDATE fact_revenue SET date_id = date_id + 1": (2, "unknown to dim_date"),
        "UPDATE dim_genre SET genre_name = 'Drama' WHERE genre_id = 2": (
            1,
            "repeated (genre_name)",
        ),
        "UPDATE dim_movies SET movie_id = movie_id + 10": (
            2,
            "would lose their dim_movies row",
        ),
        "DELETE FROM dim_distribution": (1, "would lose their dim_distribution row"),
        "INSERT INTO dim_genre VALUES (3, 'Noir'), (1, 'Epic')": (
            2,
            "repeated (genre_id)",
        ),
        "UPDATE fact_revenue SET revenue = 1 div (revenue - 20)": (2, "DIVIDE_BY_ZERO"),
        "DELETE FROM nowhere": (None, "no table"),
        "DROP TABLE dim_genre": (None, "expected INSERT"),
    }
    *outcomes, last_outcome = execute_statements(
        star, [*expected_failures, "DELETE FROM dim_date WHERE year = 2030"]
    )
    for outcome, (matched_rows, error_message) in zip(
        outcomes, expected_failures.values(), strict=True
    ):
        assert outcome.matched_rows == matched_rows and error_message in str(
            outcome.error
        )
    assert (
        last_outcome == (model.DIM_DATE, 365, None)
        and [collect_sorted_rows(star.read(spec)) for spec in TABLES[1:]] == rows_before
    )


def test_update_reads_original_values_and_ignores_existing_violations(star):
    statement = """-- a comment, with WHERE in it
        update Fact_Revenue f set revenue = coalesce(f.theaters, (SELECT max(genre_id) FROM dim_genre WHERE true)),
            `theaters` = revenue /* , where */ where revenue_id != 'it\\'s, where (' AND revenue < :most;"""
    assert execute(star, statement, {"most": 99}) == 2
    assert collect_sorted_rows(star.facts, "revenue", "theaters") == [(2, 20), (5, 10)]


def test_constraints_are_checked_per_statement_not_per_row(star):
    execute(star, "UPDATE dim_movies SET movie_id = 3 - movie_id")
    execute(
        star,
        "DELETE FROM dim_movies m WHERE NOT EXISTS (SELECT 1 FROM fact_revenue WHERE movie_id = m.movie_id)",
    )
    assert collect_sorted_rows(star.films, "movie_id", "title") == [(1, "Amber")]
    with pytest.raises(ConstraintViolation):
        execute(star, "DELETE FROM dim_movies")


def test_inserts_by_position_column_list_or_name_and_supports_keyless_tables(star):
    execute(star, "INSERT INTO dim_genre (SELECT 3, 'Noir')")
    execute(
        star, "INSERT INTO dim_genre BY NAME SELECT 'Epic' AS genre_name, 4 AS genre_id"
    )
    assert collect_sorted_rows(star.genres)[2:] == [(3, "Noir"), (4, "Epic")]
    assert execute(star, "DELETE FROM stg_revenues") == 0
    execute(
        star,
        "INSERT INTO stg_revenues (title, revenue) VALUES ('Kiln', 1), ('Kiln', 1), (NULL, 2)",
    )
    assert execute(star, "DELETE FROM stg_revenues WHERE title = 'Kiln'") == 2
    assert collect_sorted_rows(star.read(model.STG_REVENUES), "revenue") == [(2,)]
    with pytest.raises(AnalysisException, match="nothing"):
        execute(star, "UPDATE stg_revenues SET revenue = nothing WHERE false")
