"""End-to-end CLI tests, from input files to printed output. The ids and the malformed line are synthetic."""

import json

import pytest

from reelmart import cli
from reelmart.operators.constraints import ConstraintViolation
from reelmart.plans.catalog import JOBS
from reelmart.sources.replay import land_rows
from tests.support import data_folder, report, reports, write_data_folder

CSV = """id,date,title,revenue,theaters,distributor
00000000-0000-0000-0000-000000000001,2020-03-02,Kiln,100,1,Acme
00000000-0000-0000-0000-000000000002,2021-03-02,Dr. Vale,700,,Acme
cut off
"""


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses the printed table into rows."""

    def run_command(*args):
        cli.main(list(map(str, args)))
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


def test_end_to_end_from_csv_to_dashboard(run, tmp_path, monkeypatch):
    def fake_service(params):
        return 200, json.dumps(
            {
                "Title": params["t"],
                "Genre": "Drama, War",
                "Actors": "A",
                "Response": "True",
            }
        )

    monkeypatch.setattr(cli, "FilmService", lambda url: fake_service)
    (tmp_path / "revenue.csv").write_text(CSV)
    input_args = [
        "--csv",
        tmp_path / "revenue.csv",
        "--responses",
        tmp_path / "responses",
    ]
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]

    service_args = ["--url", "https://films.example/"]
    assert run("fetch", *input_args, *service_args, "--allowance", 1) == [
        ["done", "1"],
        ["not_asked", "1"],
    ]
    with pytest.raises(ConstraintViolation, match="cut off"):
        run("build", *input_args, *warehouse_args, "--strict")
    with pytest.raises(SystemExit, match="no warehouse"):
        run("filters", *warehouse_args)

    counts = dict(run("build", *input_args, *service_args, *warehouse_args))
    assert (
        len(counts),
        counts["fact_revenue"],
        counts["bridge_movie_genre"],
        counts["dim_writer"],
    ) == (14, *"140")
    assert run("rank", "movies", *warehouse_args) == [["1", "Kiln", "200"]]
    assert run("retry", *warehouse_args, "--forgiving-titles") == [["1", "700"]]
    assert run("rank", "genres", *warehouse_args, "--year", 2021, "--top", 1) == [
        ["1", "Drama", "700"]
    ]
    assert [text for *_, text in run("filters", *warehouse_args)[:5]] == [
        "All",
        "Drama",
        "War",
        "All",
        "2000",
    ]
    statement = "SELECT movie_id FROM dim_movies WHERE title = :title"
    assert run("sql", statement, *warehouse_args, "--param", "title=Kiln") == [["2"]]
    assert run(
        "sql", "SELECT line_no, reason FROM rejected_lines", *warehouse_args
    ) == [["4", "bad_shape"]]
    insert_args = [
        "change",
        "INSERT INTO dim_genre VALUES (9, :name)",
        *warehouse_args,
        "--param",
        "name=Noir",
    ]
    assert run(*insert_args) == [["1"]]
    with pytest.raises(ConstraintViolation):
        run(*insert_args)
    assert run("report", "top-people", *warehouse_args) == [
        ["actor", "1", "1", "A", "800", "2"]
    ]
    assert {orphan_count for *_, orphan_count in run("check", *warehouse_args)} == {"0"}
    assert len(run("compact", "fact_revenue", *warehouse_args)) == 2
    assert len(run("export", *warehouse_args, "--target", tmp_path / "export")) == 2


def test_fetch_requests_all_titles_by_default(run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli, "FilmService", lambda url: lambda params: (200, '{"Response": "False"}')
    )
    (tmp_path / "revenue.csv").write_text(
        CSV + "".join(f",,Film {i},,,\n" for i in range(10))
    )
    assert run(
        "fetch", "--csv", tmp_path / "revenue.csv", "--responses", tmp_path / "out"
    ) == [["not_found", "12"]]


def test_load_tables_from_csv_and_roll_back_delivery(run, tmp_path):
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    for table, csv_text in dict(
        dim_movies="7;Kiln;;;;", stg_revenues=CSV.replace("2020", "1999")
    ).items():
        (tmp_path / table).write_text(csv_text)
        run("replace", table, "--csv", tmp_path / table, *warehouse_args)
    assert dict(run("load", *warehouse_args))["dim_distribution"] == "1"
    assert run("retry", *warehouse_args, "--widen-calendar") == [["1", "100"]]
    folder = write_data_folder(tmp_path / "data", revenue_reports=[report(1)])
    run("refresh", "--data", folder, "--delivery", "bad", *warehouse_args)
    assert run("withdraw", "bad", *warehouse_args) == [["removed", "1"]]
    predict_args = ["predict", "--model", tmp_path / "model", *warehouse_args]
    assert run(*predict_args, "--train")[0][-1] == run(*predict_args)[0][-1] == "100.0"


def test_adopt_refresh_and_merge_existing_star_schema(run, tmp_path):
    args = ["--data", data_folder("sf0.001"), "--warehouse", tmp_path]
    before = dict(run("adopt", *args))
    after = dict(run("refresh", *args))
    assert 0 < int(before["fact_revenue"]) < int(after["fact_revenue"])
    assert int(dict(run("merge", "revenue", *args))["updated"]) > 0
    with pytest.raises(FileExistsError):
        run("adopt", *args)


def test_stream_processes_available_files_and_terminates(spark, run, tmp_path):
    land_rows(reports(spark, report(1), report(2)), str(tmp_path / "feed"))
    output = run(
        "stream",
        "daily-totals",
        "--landing",
        tmp_path / "feed",
        "--warehouse",
        tmp_path / "warehouse",
    )
    assert output == [["daily_totals", "1"]]


def test_job_runs_by_name_and_writes_full_result(spark, run, tmp_path):
    output = run(
        "--rows",
        3,
        "run",
        "top_genres",
        "--data",
        data_folder("sf0.001"),
        "--output",
        tmp_path / "out",
    )
    assert (len(output), spark.read.parquet(str(tmp_path / "out")).count()) == (3, 10)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    output = capsys.readouterr().out
    for name, job in JOBS.items():
        assert all(line.strip() in output for line in [name, *job.__doc__.splitlines()])
