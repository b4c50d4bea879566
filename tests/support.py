"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart import feeds
from reelmart.runtime import build_session
from reelmart.sources.snapshot import FOLDER_TABLES
from reelmart.sources.tables import Table

# Tests run many tiny queries, so startup latency matters more than throughput.
FAST_STARTUP_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}

# Force small tables through the large-table code paths: no broadcast joins, multiple tasks per stage, salted keys.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.reelmart.minHotRows": "2",
}

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def start_session() -> SparkSession:
    spark = build_session("local[*]", FAST_STARTUP_CONF)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def new_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns default to null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_data_folder(folder: Path, **tables) -> str:
    """Write each table's rows to Parquet and return the folder path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, spec in FOLDER_TABLES.items():
        pq.write_table(
            make_arrow_table(spec.ddl, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def report(row_no: int, **overrides) -> dict:
    defaults = dict(
        report_date=date(2020, 3, 2),
        title="Kiln",
        revenue=100,
        theaters=1,
        distributor="Acme",
    )
    return {
        "row_no": row_no,
        "id": f"r{row_no}",
        "received_at": datetime(2020, 3, 3),
        **defaults,
        **overrides,
    }


def document(doc_no: int, **overrides) -> dict:
    return {
        "doc_no": doc_no,
        "fetched_at": datetime(2020, 1, 1),
        "title": "Kiln",
        "release_year": "2019",
        **overrides,
    }


def reports(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, feeds.REVENUE_REPORTS.ddl, rows)


def documents(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, feeds.FILM_DOCUMENTS.ddl, rows)


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls first. Float values are ignored so that rounding errors cannot change the order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (v is not None, 0 if isinstance(v, float) else v) for v in row
        ],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order((df.select(*columns) if columns else df).collect())


def run_sql(folder: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query against a data folder and return its schema, as (name, type) pairs, and its rows."""
    with duckdb.connect() as conn:
        for name in FOLDER_TABLES:
            path = Path(folder, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = conn.execute(query)
        dtypes = [
            (name, DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype, *_ in cursor.description
        ]
        return dtypes, cursor.fetchall()


def assert_same_rows(actual, expected) -> None:
    actual = in_order(actual)
    expected = in_order(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    expected_dtypes, expected_rows = run_sql(folder, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_of(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's metrics, populated on exit: ``stages`` run, and rows ``read``, ``wrote`` and ``shuffled``."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    ):
        metrics.update(stages=1, read=stage.inputRecords(), wrote=stage.outputRecords())
        metrics.update(
            shuffled=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )


class Crash(Exception):
    """Simulated crash of the process running a job."""


def fail_next_write(monkeypatch, target_table: Table, published: bool = False) -> None:
    """Make a table's next write fail once its files are on disk: just after publishing if ``published``, else just before."""
    original_publish = Table._publish
    pending_paths = {target_table.path}

    def publish_or_crash(table, *args):
        if table.path not in pending_paths or published:
            original_publish(table, *args)
        if table.path in pending_paths:
            pending_paths.clear()
            raise Crash(table.spec.name)

    monkeypatch.setattr(Table, "_publish", publish_or_crash)
