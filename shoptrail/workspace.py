"""Utilities for working directories on the cluster's shared file system and for concurrent Spark actions."""

from __future__ import annotations

import atexit
import contextvars
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shoptrail.session import is_local_mode, temporary_defaults

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
STORE_SETTING = "spark.shoptrail.store"
_SCRATCH = f"scratch-{uuid.uuid4().hex}"
# Without this, the shuffle files of a finished step stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROWS_PER_TASK = 250_000
_scratch_in_scope: contextvars.ContextVar[list[Folder]] = contextvars.ContextVar(
    "scratch_in_scope"
)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries whose default file system differs from Spark's."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_matches(self) -> bool:
        """Like `exists`, but the path may be a glob pattern."""
        return bool(self._files.globStatus(self._path))

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def is_finished_write(self) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return self._files.exists(self._to_path(self._path, "_SUCCESS"))

    def touch(self, name: str, modified_ms: int = -1) -> None:
        """Create an empty file ``name`` if it does not exist, and optionally set its modification time."""
        file_path = self._to_path(self._path, name)
        self._files.createNewFile(file_path)
        self._files.setTimes(file_path, modified_ms, -1)

    def move_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._to_path(target)):
            raise OSError(f"could not move {self._path} to {target}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created earlier in the same run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the directory shared by all executors."""
    return f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def store_folder(spark: SparkSession, name: str) -> str | None:
    """Return the path of ``name`` in the `STORE_SETTING` store, stable across runs, or None if no store is set."""
    store = spark.conf.get(STORE_SETTING, None)
    return f"{store.rstrip('/')}/{name}" if store else None


def job_folder(spark: SparkSession, name: str) -> str:
    """Return the path for a built-in query's models, checkpoints and tables: in the store if set, else a new one."""
    return store_folder(spark, name) or new_folder(spark, name)


def scratch_folder(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Like `new_folder`, but for intermediate data that is deleted by `freeing_scratch` or at application exit."""
    root = f"{parent_dir or _shared_root(spark)}/{_SCRATCH}"
    scratch = Folder(spark, root)
    path = f"{root}/{prefix}-{uuid.uuid4().hex}"
    scratch.create()
    scratch.remove_at_exit()
    _scratch_in_scope.get([]).append(Folder(spark, path))
    return path


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. For jobs that persist their results."""
    folders: list[Folder] = []
    token = _scratch_in_scope.set(folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return single_machine_root()


@functools.cache
def single_machine_root() -> str:
    """Return a per-process temporary directory, for local mode only."""
    root = tempfile.mkdtemp(prefix="shoptrail-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the planner accurate
    size statistics, so later joins broadcast the result exactly when it is small enough.
    """
    return _write_and_read(df, scratch_folder(df.sparkSession, "stage"))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationState:
    """The materialized state of an iterative job. Each save cleans up its shuffle files and the previous state."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path: str | None = None

    def save(
        self, df: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Materialize ``df`` and return it with ``metric`` (default: row count), observed during the write."""
        metric = count("*") if metric is None else metric
        observation = Observation()
        path = scratch_folder(self._spark, "iteration")
        with temporary_defaults(self._spark, _SHUFFLE_CLEANUP_CONF):
            materialized_df = _write_and_read(
                df.observe(observation, metric.alias("measure")), path
            )
        self.release()
        self._path = path
        return materialized_df, observation.get["measure"]

    def release(self) -> None:
        """Delete the saved state. Call only when it will not be read again."""
        if self._path:
            Folder(self._spark, self._path).remove()
        self._path = None


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce ``df`` based on its approximate row count. A small batch then needs no shuffle and writes one file."""
    return df.coalesce(row_count // _ROWS_PER_TASK + 1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all, then return results or raise in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [
            pool.submit(contextvars.copy_context().run, target)
            for target in thread_targets
        ]
    return [future.result() for future in futures]
