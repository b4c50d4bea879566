from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmart.schema import Partitioning, TableSpec
from reelmart.sources.tables import Delivery, Table
from tests.support import Crash, fail_next_write, collect_sorted_rows, work_of

NUMBERS_TABLE = TableSpec("numbers", dict(id="bigint"))
PARTITIONED_NUMBERS_TABLE = TableSpec(
    "numbers", dict(id="bigint"), partitioning=Partitioning("tens", "id div 10")
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), NUMBERS_TABLE)


@pytest.fixture
def numbers(spark):
    return lambda *bounds: spark.range(*bounds, numPartitions=1)


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def test_new_table_is_empty_with_declared_schema(table):
    table.create()
    table.create()
    assert (table.version, table.read().dtypes, ids(table.read())) == (
        1,
        [("id", "bigint")],
        [],
    )


def test_appends_accumulate_with_snapshot_isolation(spark, table, numbers):
    reader = Table(spark, table.path, NUMBERS_TABLE)
    table.append(numbers(2))
    snapshot_df = reader.read()
    assert ids(table.append(numbers(2, 4))) == [2, 3]
    assert (ids(snapshot_df), ids(reader.read()), ids(table.appended_since(1))) == (
        [0, 1],
        [0, 1, 2, 3],
        [2, 3],
    )


def test_empty_append_does_not_create_version(table, numbers):
    table.append(numbers(0))
    assert table.version == 0


def test_failed_replace_preserves_existing_rows(table, numbers):
    table.replace(numbers(2))
    with pytest.raises(PySparkException):
        table.replace(numbers(5).selectExpr("IF(id < 4, id, raise_error('no')) AS id"))
    assert ids(table.read()) == [0, 1]


def test_read_ignores_uncommitted_files(table, numbers, monkeypatch):
    table.append(numbers(2))
    fail_next_write(monkeypatch, table)
    with pytest.raises(Crash):
        table.append(numbers(2, 4))
    assert ids(table.read()) == [0, 1]
    assert len(table.unused_paths()) == 1


def test_concurrent_write_conflict_fails_later_commit(spark, table, numbers):
    concurrent_writer = Table(spark, table.path, NUMBERS_TABLE)
    with pytest.raises(FileExistsError):
        table.append(
            numbers(2), check=lambda _: concurrent_writer.append(numbers(7, 8))
        )
    assert ids(table.read()) == [7]


def test_delivery_is_idempotent_after_compaction(table, numbers):
    table.append(numbers(1), Delivery("feed", 0))
    table.append(numbers(1, 2), Delivery("feed", 1))
    table.compact()
    table.append(numbers(1), Delivery("feed", 0))
    table.rewrite(lambda df: df.union(df), delivery=Delivery("feed", 1))
    assert (ids(table.read()), len(table.paths())) == ([0, 1], 1)


def test_compaction_skips_large_directories(table, numbers):
    for df in [numbers(5_000), numbers(5_000, 5_001), numbers(5_001, 5_002)]:
        table.append(df)
    large_dir = table.paths()[0]
    table.compact(small_bytes=2_000)
    table.compact(small_bytes=2_000)
    assert (table.version, table.paths()[:-1], ids(table.read())) == (
        4,
        [large_dir],
        list(range(5_002)),
    )


def test_replaced_delivery_can_be_reapplied(table, numbers):
    for name, df in [
        ("monday", numbers(1)),
        ("tuesday", numbers(2)),
        ("monday", numbers(1)),
    ]:
        table.replace(df, Delivery(name))
    assert ids(table.read()) == [0]


def test_only_selected_partitions_are_read_or_rewritten(spark, tmp_path, numbers):
    table = Table(spark, str(tmp_path), PARTITIONED_NUMBERS_TABLE)
    table.append(numbers(9, 112, 6))
    untouched_paths = {path for path in table.paths() if not path.endswith("=1")}
    table.rewrite(lambda df: df.selectExpr("id + 1 AS id"), [1])
    assert untouched_paths < set(table.paths())
    assert (
        ids(table.read_partitions([1])),
        len(table.read_partitions([1]).inputFiles()),
    ) == ([16], 1)


def test_registered_external_files_are_not_modified(table, numbers, tmp_path):
    source_dir = tmp_path / "source"
    numbers(3).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table.adopt(str(source_dir))
    table.rewrite(lambda df: df.where("id > 0"))
    assert ids(table.read()) == [1, 2]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents
    assert all(
        Path(path).is_relative_to(table.path)
        for path in table.paths() + table.unused_paths()
    )


def test_swap_rewrites_only_files_with_deleted_rows(spark, numbers, tmp_path):
    source_dir, table = str(tmp_path / "odd name #1%"), Table(
        spark, str(tmp_path / "a table"), PARTITIONED_NUMBERS_TABLE
    )
    spark.range(40, numPartitions=4).write.parquet(source_dir)
    table.adopt(source_dir)
    stale_df = table.located().where("id = 11")
    for deleted_id, expected_rows_written in [(12, 10), (13, 9), (35, 10)]:
        with work_of(spark) as metrics:
            table.swap(
                table.located().where(f"id = {deleted_id}"),
                numbers(100 + deleted_id, 101 + deleted_id),
            )
        assert metrics["wrote"] == expected_rows_written
    assert ids(table.read()) == sorted({*range(40), 112, 113, 135} - {12, 13, 35})
    with pytest.raises(ValueError, match="has changed"):
        table.swap(stale_df, numbers(0))


def test_swap_keeps_null_predicate_rows_and_later_appends_without_shuffling_them(
    spark, table, numbers
):
    table.append(numbers(1000))
    is_large = F.expr("nullif(id, 0) > 2")
    deletes_df = table.located().where(is_large)
    table.append(numbers(5000, 5001))
    with work_of(spark) as metrics:
        table.swap(deletes_df, numbers(7, 8), chosen_by=is_large)
    assert ids(table.read()) == [0, 1, 2, 7, 5000]
    assert metrics["shuffled"] < 10


def test_read_rejects_schema_mismatch(spark, table):
    table.create()
    with pytest.raises(ValueError, match="holds"):
        Table(spark, table.path, TableSpec("numbers", dict(id="string"))).read()
