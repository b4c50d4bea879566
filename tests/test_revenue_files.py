"""Tests for CSV staging. The IDs and malformed lines are synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from reelmart.feeds import CSV_LINES
from reelmart.loads import csv_tables, revenue_files
from reelmart.model import GENRES, REPORT_COLUMNS, STG_REVENUES
from reelmart.operators.constraints import ConstraintViolation
from reelmart.schema import TableSpec
from reelmart.sources.landing import read_csv, read_lines
from reelmart.sources.replay import land_csv_files
from tests.support import (
    Crash,
    fail_next_write,
    make_df,
    collect_sorted_rows,
    new_session,
    work_of,
)

HEADER = ",".join(revenue_files.HEADER)
ID = "0000000a-0000-0000-0000-00000000000b"
VALID_LINE = f"{ID},2020-03-02,Kiln,100,1,Acme"


def make_csv_lines_df(spark, *lines):
    return make_df(
        spark,
        CSV_LINES.ddl,
        [("a.csv", line_no, text) for line_no, text in enumerate(lines, start=1)],
    )


def test_each_line_gets_first_matching_reject_reason(spark):
    expected = {
        VALID_LINE: None,
        ",,,,,": None,
        "": "bad_shape",
        VALID_LINE + ",": "bad_shape",
        VALID_LINE.replace("Kiln", '"Kiln'): "bad_shape",
        HEADER: "bad_id",
        f"{ID},2021-02-29,Kiln,lots,1,Acme": "bad_date",
        f"{ID},2020-03-02,Kiln,{2**63},x,Acme": "bad_revenue",
        f"{ID},2020-03-02,Kiln,{-(2**63)},{2**31},Acme": "bad_theaters",
    }
    parsed_df = revenue_files.parse_lines(make_csv_lines_df(spark, HEADER, *expected))
    assert [
        reason for _, reason in collect_sorted_rows(parsed_df, "line_no", "reason")
    ] == ["header", *expected.values()]


def test_staging_handles_mixed_delimiters_quoting_line_endings_and_compression(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "csv"
    (folder / "deeper").mkdir(parents=True)
    text = f"{HEADER}\n{VALID_LINE}\n"
    (folder / "a.csv").write_text(
        text.replace(ID, ID.upper()).replace("Kiln", '"Kiln"')
    )
    (folder / "b.csv").write_text(
        text.replace(",", ";"), encoding="utf-8-sig", newline="\r\n"
    )
    (folder / "deeper" / "a.csv").write_text(text.replace(",", "\t").rstrip())
    (folder / "d.csv.gz").write_bytes(gzip.compress(text.replace(",", "|").encode()))
    (folder / "unreadable.csv").write_text(text.replace("id,date", "date,id"))
    staged_df = revenue_files.stage_files(warehouse, str(folder))
    assert (
        collect_sorted_rows(staged_df, *REPORT_COLUMNS)
        == [(ID, date(2020, 3, 2), "Kiln", 100, 1, "Acme")] * 4
    )
    ((file_name, *reject_fields),) = collect_sorted_rows(
        warehouse.read(revenue_files.REJECTED_LINES)
    )
    assert (Path(file_name).name, *reject_fields) == (
        "unreadable.csv",
        2,
        "bad_header",
        VALID_LINE,
    )


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    session = new_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    )
    for name in "ab":
        (tmp_path / name).write_text("\n".join(map(str, range(1, 600))))
    assert session.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
    numbered_lines = collect_sorted_rows(
        read_lines(session, str(tmp_path)), "line_no", "line_text"
    )
    assert numbered_lines == [
        (line_no, str(line_no)) for line_no in range(1, 600) for _ in "ab"
    ]


def test_staging_overwrite_is_atomic(warehouse, tmp_path, monkeypatch):
    def stage_lines(*lines, strict=False):
        (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines]))
        return revenue_files.stage_files(warehouse, str(tmp_path / "a.csv"), strict)

    stage_lines(VALID_LINE, VALID_LINE)
    with pytest.raises(ConstraintViolation, match="bad_shape"):
        stage_lines(VALID_LINE, "cut off", strict=True)
    fail_next_write(monkeypatch, warehouse.table(STG_REVENUES))
    with pytest.raises(Crash):
        stage_lines(VALID_LINE)
    assert warehouse.read(STG_REVENUES).count() == 2
    assert stage_lines(VALID_LINE).count() == 1


def test_landing_archive_in_chunks_preserves_file_names_and_line_numbers(
    spark, tmp_path
):
    line_keys = [
        (name, line_no)
        for name in ("a.csv", "_é/" * 200)
        for line_no in (*range(1, 9), 11, 12, 40)
    ]
    lines = [
        (name, line_no, f"\N{BYTE ORDER MARK}{line_no}\r" * (line_no % 3))
        for name, line_no in line_keys
    ]
    archive_df = make_df(spark, CSV_LINES.ddl, lines)
    land_csv_files(archive_df, str(tmp_path), lines_per_piece=2)
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == collect_sorted_rows(
        archive_df
    )
    assert len(list(tmp_path.glob("piece=*"))) == 12


def test_large_file_keeps_rejected_line_number_and_writes_lines_at_most_twice(
    spark, warehouse, tmp_path
):
    line_expr = f"CASE id WHEN 1 THEN '{HEADER}' WHEN 100005 THEN 'cut off' ELSE ',,,,,' END AS line_text"
    land_csv_files(
        spark.range(1, 100_011).selectExpr(
            "'a.csv' AS file_name", "id AS line_no", line_expr
        ),
        f"{tmp_path}/csv",
    )
    with work_of(spark) as metrics:
        staged_df = revenue_files.stage_files(warehouse, f"{tmp_path}/csv")
    assert collect_sorted_rows(warehouse.read(revenue_files.REJECTED_LINES)) == [
        ("a.csv", 100_005, "bad_shape", "cut off")
    ]
    assert staged_df.count() == 100_008 and metrics["wrote"] < 2 * 100_020


def test_delimiter_header_and_date_format_are_inferred_per_file(warehouse, tmp_path):
    spec = TableSpec(
        "notes",
        dict(day="date", stars="int", share="double"),
        audit=dict(row_no="bigint"),
    )
    files = {
        "day first.csv": "when;how,good,is,it;x\n01.02.2020;1;0.5\n13.02.2020;2;\n02.13.2020;3;\n",
        "month first.csv": '01/02/2020|4|""\n02/13/2020|"5"|1e1\n02/14-2020|6|\n',
        "iso.csv": "2020-02-03\t7\t\n\t 8\t\n1,2,3\n",
    }
    (tmp_path / "csv").mkdir()
    for name, text in files.items():
        (tmp_path / "csv" / name).write_text(text)
    csv_tables.load_by_position(warehouse, str(tmp_path / "csv"), spec)
    assert collect_sorted_rows(
        warehouse.table(spec).read(audit=True), "stars", "day", "share", "row_no"
    ) == [
        (1, date(2020, 2, 1), 0.5, 2),
        (2, date(2020, 2, 13), None, 3),
        (4, date(2020, 1, 2), None, 1),
        (5, date(2020, 2, 13), 10.0, 2),
        (7, date(2020, 2, 3), None, 1),
    ]
    rejects = collect_sorted_rows(
        warehouse.read(revenue_files.REJECTED_LINES), "line_no", "reason"
    )
    assert rejects == [
        (2, "bad_stars"),
        (3, "bad_day"),
        (3, "bad_shape"),
        (4, "bad_day"),
    ]


def test_load_by_position_enforces_table_constraints(warehouse, tmp_path):
    path = tmp_path / "genres.csv"
    path.write_text("1,Drama\n")
    csv_tables.load_by_position(warehouse, str(path), GENRES.dimension)
    path.write_text("1,Drama\n2,Drama\n")
    with pytest.raises(ConstraintViolation, match="genre_name"):
        csv_tables.load_by_position(warehouse, str(path), GENRES.dimension)
    assert collect_sorted_rows(warehouse.genres) == [(1, "Drama")]


def test_read_csv_maps_columns_by_position(spark, warehouse, tmp_path):
    spec = TableSpec("notes", dict(note="string", stars="int"))
    path = tmp_path / "notes.csv"
    path.write_text('first;second\n"two\nlines, ""quoted""";4\n')
    warehouse.replace(spec, read_csv(spark, str(path), spec, multiLine=True))
    path.write_text("first,second\nfine,many\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        warehouse.replace(spec, read_csv(spark, str(path), spec))
    assert collect_sorted_rows(warehouse.read(spec)) == [('two\nlines, "quoted"', 4)]
