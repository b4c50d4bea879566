"""Spark session setup, size estimation, shared scratch storage and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from itertools import count
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every id seen so far, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Cache generated code: the same few plans run for many tables in a build and for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "short_lived", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Any other classic session also works."""
    builder = SparkSession.builder.appName("reelmart").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. It is based on input file sizes and ignores filters."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory for intermediate results, shared by all executors.

    On a cluster it must be configured through ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not scratch_root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_root = tempfile.mkdtemp(prefix="reelmart-")
        atexit.register(shutil.rmtree, scratch_root, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the enclosing ``short_lived_scratch``, if any, exits."""
    path = new_scratch_path(spark, prefix)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is not None:
        scoped_folders.append(Folder(spark, path))
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, preserving its partitioning."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the scratch directory and read it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics and allows column pruning.
    """
    return _write_and_read_back(df, new_scoped_scratch_path(df.sparkSession, "rows"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scoped scratch directories on exit, so loads and long-running streams don't leak files."""
    scoped_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then clean up its intermediate directories and shuffle files."""
    path = new_scoped_scratch_path(spark, "rows")
    with short_lived_scratch(), setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return _write_and_read_back(build(), path)


def iterate(
    initial_state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    should_stop: Callable[[DataFrame, int], bool],
) -> DataFrame:
    """Apply ``step`` until ``should_stop`` is true. Both receive the state and the number of completed iterations.

    Each state is written to the scratch directory to truncate lineage, so losing an executor costs at most
    one iteration. Only the latest state is kept on disk.
    """
    spark = initial_state.sparkSession
    state = initial_state
    previous_path = None
    for iteration in count():
        path = new_scoped_scratch_path(spark, "state")
        with short_lived_scratch(), setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
            state = _write_and_read_back(step(state, iteration), path)
        if previous_path:
            Folder(spark, previous_path).remove()
        if should_stop(state, iteration + 1):
            return state
        previous_path = path


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
