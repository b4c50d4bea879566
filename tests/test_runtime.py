from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelmart import runtime
from tests.support import Crash, new_session


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_session_scratch_root(spark):
    scratch_root = Path(urlparse(runtime.get_scratch_root(spark)).path)
    assert all(
        path.is_relative_to(scratch_root)
        for path in get_input_files(runtime.materialize(spark.range(3)))
    )
    assert runtime.get_scratch_root(new_session(spark, {})) == runtime.get_scratch_root(
        spark
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_cleanup_removes_only_files_created_in_scope(spark):
    outer_files = get_input_files(runtime.materialize(spark.range(3)))
    with runtime.short_lived_scratch():
        (scoped_files,) = runtime.run_in_parallel(
            spark, lambda: get_input_files(runtime.materialize(spark.range(3)))
        )
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert all(path.exists() for path in outer_files)


def test_iterate_retains_only_final_state_files(spark):
    files_per_iteration = []

    def should_stop(state_df, iteration):
        files_per_iteration.append(get_input_files(state_df))
        return iteration == 3

    final_df = runtime.iterate(
        spark.range(2),
        lambda state_df, _: state_df.selectExpr("id + 1 AS id"),
        should_stop,
    )
    assert sorted(final_df.collect()) == [(3,), (4,)]
    assert [all(path.exists() for path in files) for files in files_per_iteration] == [
        False,
        False,
        True,
    ]


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_files = []

    def build_df():
        intermediate_files.extend(
            get_input_files(df := runtime.materialize(spark.range(3)))
        )
        return df

    assert runtime.materialize_and_clean_up(spark, build_df).count() == 3 and not any(
        path.exists() for path in intermediate_files
    )
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP_SETTING) == "false"


def test_parallel_steps_all_finish_before_a_failure_is_raised(spark):
    counts = []

    def fail():
        raise Crash

    with pytest.raises(Crash):
        runtime.run_in_parallel(
            spark, fail, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
