import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoptrail.session import LOCAL_CHECKPOINTS, state_store_defaults
from shoptrail.sinks.jdbc import get_configured_database
from shoptrail.workspace import (
    SHARED_FOLDER_SETTING,
    IterationState,
    freeing_scratch,
    materialize,
    new_folder,
    run_concurrently,
)


def make_stub_session(master, conf):
    """Return a SparkSession stub with only the attributes needed to resolve a scratch directory."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_scratch_dirs_are_unique_and_on_shared_storage():
    cluster_session = make_stub_session(
        "yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    first_dir = new_folder(cluster_session, "job")
    second_dir = new_folder(cluster_session, "job")
    assert first_dir.startswith("hdfs:///shared/job-") and first_dir != second_dir


def test_cluster_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_folder(make_stub_session("yarn", {}), "job")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        get_configured_database(make_stub_session("yarn", {}))


def test_local_mode_requires_no_config():
    assert os.path.isdir(
        os.path.dirname(new_folder(make_stub_session("local[2]", {}), "job"))
    )


def test_iteration_retains_only_latest_state(spark):
    state = IterationState(spark)
    first_df, _ = state.save(spark.range(4), count("*"))
    first_file = first_df.inputFiles()[0].removeprefix("file://")
    second_df, total = state.save(
        first_df.select((col("id") * 2).alias("id")), F.sum("id")
    )
    assert (total, second_df.count(), os.path.exists(first_file)) == (12, 4, False)


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_job_cleans_up_only_its_own_intermediate_data(spark):
    def write_scratch_file():
        return materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")

    unrelated_file = write_scratch_file()
    with freeing_scratch():
        job_files = [write_scratch_file(), *run_concurrently(spark, write_scratch_file)]
    assert [*map(os.path.exists, [unrelated_file, *job_files])] == [True, False, False]


@pytest.mark.parametrize(
    ("uri", "applied"),
    [("file:/stores/ads", True), ("hdfs://cluster/stores/ads", False)],
)
def test_local_checkpoint_config_applies_only_to_local_paths(spark, uri, applied):
    with state_store_defaults(spark, uri):
        assert [
            spark.conf.get(key, None) == value
            for key, value in LOCAL_CHECKPOINTS.items()
        ] == [applied] * 2
    assert not any(spark.conf.get(key, None) for key in LOCAL_CHECKPOINTS)
