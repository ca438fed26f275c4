"""SparkSession creation and default job settings that a deployment can override."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Running totals never expire, so their state must be stored on disk rather than on the heap.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Hadoop's local file system already provides checksums and atomic renames. Spark's default checkpoint file manager
# adds no further guarantees, but spawns several subprocesses for each file it commits.
LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# These must be set before the session is created. They reduce the fixed overhead per micro-batch or loop iteration.
STARTUP = {
    "spark.ui.enabled": "false",
    # Do not record the call site of every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch generates more classes than the default codegen cache holds, so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The application is single-user. Disabling per-session class loaders lets its streams share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def open_session(name: str, hive: bool = False) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``, optionally with Hive metastore support."""
    builder = SparkSession.builder.appName(name).config(map=STARTUP)
    spark = (builder.enableHiveSupport() if hive else builder).getOrCreate()
    _set_if_unset(spark, DEFAULTS)
    return spark


def state_store_defaults(
    spark: SparkSession, checkpoint_uri: str
) -> AbstractContextManager[None]:
    """Apply state store defaults to a stream started in this context. They then persist in its checkpoint.

    On a cluster, state is stored on disk. Local mode uses one state partition per core instead of Spark's 200.
    """
    partition_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    local_conf = partition_conf | (
        LOCAL_CHECKPOINTS if checkpoint_uri.startswith("file:") else {}
    )
    return temporary_defaults(spark, local_conf if is_local_mode(spark) else DISK_STATE)


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    added_keys = _set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
