"""Parquet tables that a stream updates one micro-batch at a time.

Each batch writes only to its own directory. Replaying a batch overwrites that directory, and readers skip
uncommitted directories. Combined with Spark's checkpoint, this provides exactly-once semantics.
"""

from __future__ import annotations

import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from shoptrail.workspace import Folder

_SEED_BATCH_ID = -1
_VERSION = "written_in"
_REMOVED = "removed"
_PERIOD = "period_folder"


class StaleBatchError(ValueError):
    """Raised when a stream would overwrite older batches, most likely because its checkpoint was lost."""

    def __init__(self, path: str, batch_id: int):
        super().__init__(
            f"{path} is ahead of batch {batch_id}; it belongs to another checkpoint"
        )


def _write_folder(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )


class BatchLog:
    """An append-only table, partitioned into ``batch=<number>/`` directories."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. Only the latest batch may be replayed."""
        self.check_not_ahead(batch_id)
        _write_folder(
            df.selectExpr(*self._schema.names), f"{self._path}/batch={batch_id}"
        )

    def check_not_ahead(self, batch_id: int) -> None:
        if Folder(self._spark, f"{self._path}/batch={batch_id + 1}").exists():
            raise StaleBatchError(self._path, batch_id)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.read_numbered().drop("batch")

    def read_numbered(self) -> DataFrame:
        """Like `read`, but include each row's batch ID in a ``batch`` column."""
        return self._read(self._finished())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([batch_id]).drop("batch")

    def batch_count(self) -> int:
        return len(self._finished())

    def _finished(self) -> list[int]:
        """Return the committed batch IDs. Batches are written in order, so only the latest can be uncommitted."""
        names = Folder(self._spark, self._path).names()
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        if (
            batch_ids
            and not Folder(
                self._spark, f"{self._path}/batch={batch_ids[-1]}"
            ).is_finished_write()
        ):
            batch_ids.pop()
        return batch_ids

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType([*self._schema]).add("batch", "long")
        )
        if batch_ids:
            reader = reader.option("basePath", self._path)
        stored_df = reader.parquet(
            *[f"{self._path}/batch={batch_id}" for batch_id in batch_ids]
        )
        return stored_df.selectExpr(*self._schema.names, "batch")


class RefreshableTable:
    """A Parquet table for stream-static joins. Spark caches its file listing until it is explicitly refreshed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._rows: DataFrame | None = None

    def read(self) -> DataFrame:
        if self._rows is None:
            Folder(self._spark, self._path).create()
            self._rows = (
                self._spark.read.schema(self._schema)
                .option("recursiveFileLookup", True)
                .parquet(self._path)
            )
        return self._rows

    def replace(self, df: DataFrame) -> None:
        _write_folder(df, self._path)
        self.refresh()

    def refresh(self) -> None:
        if self._rows is not None:
            self._rows._jdf.queryExecution().analyzed().refresh()


class _BatchRange(NamedTuple):
    """The inclusive range of batch IDs whose changes are stored in one directory."""

    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"batches_{self.first}_{self.last}"

    def absorbs(self, other: _BatchRange) -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


class KeyedStore(ABC):
    """A merge-on-read table with one row per key. Subclasses define how an upsert updates an existing key.

    An upsert writes only the changed keys, so its cost is independent of the store's size. To limit how many
    directories readers must merge, every ``merge_every`` directories are compacted into one, then every
    ``merge_every`` compacted ones, and so on. Compaction runs in a background thread and never blocks a batch.
    Compacted files are sorted by key, so put the column that readers filter on first.

    To enable partition pruning, set ``period`` to a key column whose values are valid directory names.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        merge_every: int = 16,
        period: str | None = None,
    ):
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self._spark = spark
        self._path = path
        self._merge_every = merge_every
        self._period = period
        self._schema = StructType.fromDDL(f"{keys}, {values}")
        self.keys = StructType.fromDDL(keys).names
        self._values = StructType.fromDDL(values).names
        self._created: set[_BatchRange] = set()
        self._folding = threading.Thread()

    def seed(self, df: DataFrame) -> None:
        """Load the initial state, one row per key; missing values are null. No-op if any batch is committed."""
        if not self._spans():
            self.upsert(df.to(self._schema), _SEED_BATCH_ID)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Apply one batch's changes, one row per key. Only the latest batch may be replayed."""
        ranges = self._spans()
        if any(r.last > batch_id for r in ranges):
            raise StaleBatchError(self._path, batch_id)
        self._write(df.selectExpr(*self._schema.names), _BatchRange(batch_id, batch_id))
        if batch_id >= self._merge_every and not self._folding.is_alive():
            self._fold_before(batch_id, ranges)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows prior to the latest batch if its ID is passed as ``before``."""
        ranges = self._current(before)
        return self._visible(
            self._merged(self._read(ranges)) if len(ranges) > 1 else self._read(ranges)
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by the latest batch, if any."""
        return self._visible(
            self._read([r for r in self._spans() if r == (batch_id, batch_id)])
        )

    def wait_for_folding(self) -> None:
        if self._folding.is_alive():
            self._folding.join()

    @abstractmethod
    def _merged(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple directories into one row per key."""

    def _visible(self, df: DataFrame) -> DataFrame:
        return df

    def _fold_before(self, batch_id: int, ranges: Sequence[_BatchRange]) -> None:
        """Compact the largest completed batch range that has multiple directories. The source directories are
        retained until the next compaction so that in-flight reads can finish."""
        active_ranges, size, target = _outermost_ranges(ranges), self._merge_every, None
        while size <= batch_id:
            end = batch_id - batch_id % size
            candidate = _BatchRange(end - size, end - 1)
            size = size * self._merge_every
            target = (
                candidate if sum(map(candidate.absorbs, active_ranges)) > 1 else target
            )
        if target or batch_id % self._merge_every == 0:
            for obsolete_range in self._created.intersection(ranges).difference(
                active_ranges
            ):
                Folder(self._spark, f"{self._path}/{obsolete_range.folder}").remove()
                self._created.remove(obsolete_range)
        if target:
            df = self._merged(
                self._read([r for r in active_ranges if target.absorbs(r)])
            )
            self._folding = threading.Thread(
                target=self._write, args=(df.sortWithinPartitions(*self.keys), target)
            )
            self._folding.start()

    def _write(self, df: DataFrame, batch_range: _BatchRange) -> None:
        path = f"{self._path}/{batch_range.folder}"
        if not Folder(self._spark, path).exists():
            self._created.add(batch_range)
        if self._period:
            _write_folder(df.withColumn(_PERIOD, col(self._period)), path, [_PERIOD])
        else:
            _write_folder(df, path)

    def _read(
        self, ranges: Sequence[_BatchRange], periods: Collection[str] | None = None
    ) -> DataFrame:
        paths = [f"{self._path}/{r.folder}" for r in ranges]
        if periods is not None:
            partitions = {f"{_PERIOD}={period}" for period in periods}
            paths = [
                f"{p}/{name}"
                for p in paths
                for name in Folder(self._spark, p).names()
                if name in partitions
            ]
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _current(self, before: int | None) -> list[_BatchRange]:
        return _outermost_ranges(
            [r for r in self._spans() if before is None or r.last < before]
        )

    def _spans(self) -> list[_BatchRange]:
        names = Folder(self._spark, self._path).names()
        matches = (
            re.fullmatch(r"batches_(-?[0-9]+)_(-?[0-9]+)", name) for name in names
        )
        ranges = [
            _BatchRange(int(match[1]), int(match[2])) for match in matches if match
        ]
        return [
            r
            for r in ranges
            if Folder(self._spark, f"{self._path}/{r.folder}").is_finished_write()
        ]


class LatestValueStore(KeyedStore):
    """A keyed store in which an upsert overwrites an existing key's values or deletes the key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        merge_every: int = 16,
    ):
        super().__init__(
            spark,
            path,
            keys,
            f"{values}, {_REMOVED} boolean, {_VERSION} bigint",
            merge_every,
        )
        self._files = RefreshableTable(spark, path, self._schema)

    def upsert(
        self, df: DataFrame, batch_id: int, remove: Column | bool = False
    ) -> None:
        super().upsert(
            df.withColumns(
                {_REMOVED: lit(remove), _VERSION: lit(batch_id).cast("long")}
            ),
            batch_id,
        )
        self._files.refresh()

    def retract(self, batch_id: int) -> None:
        """Roll back ``batch_id`` if it was written. Only the latest batch can be rolled back."""
        if Folder(
            self._spark, f"{self._path}/{_BatchRange(batch_id, batch_id).folder}"
        ).exists():
            self.upsert(self._read([]), batch_id)

    def versions(self, before: int) -> DataFrame:
        """Like `read`, but skip the merge to avoid a shuffle. The result may include superseded row versions."""
        return self._visible(self._read(self._current(before)))

    def overlay(self, df: DataFrame, batch_id: int, key_filter: Column) -> DataFrame:
        """Merge the batch ``df`` with the earlier rows that match ``key_filter``, without writing to the store."""
        stored_df = self._read(self._current(batch_id)).filter(key_filter)
        updates_df = df.withColumns({_REMOVED: lit(False), _VERSION: lit(batch_id)})
        return self._visible(self._merged(stored_df.unionByName(updates_df)))

    def follow(self) -> DataFrame:
        """Return a live view for streaming queries. Unlike `read`, it reflects later upserts on this instance."""
        return self._visible(self._merged(self._files.read()))

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[max_by(column, _VERSION).alias(column) for column in self._values]
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(_REMOVED)).drop(_REMOVED, _VERSION)


class CounterStore(KeyedStore):
    """A keyed store in which an upsert increments an existing key's values."""

    def increments(
        self, before: int | None = None, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Return the unmerged deltas that `read` sums. Avoids a shuffle for callers that aggregate them anyway."""
        return self._read(self._current(before), periods)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.sum(column).alias(column) for column in self._values]
        )


def _outermost_ranges(ranges: Sequence[_BatchRange]) -> list[_BatchRange]:
    """Return the ranges not contained in any other range. Ranges are either nested or disjoint."""
    outermost: list[_BatchRange] = []
    for batch_range in sorted(ranges, key=lambda r: (r.first, -r.last)):
        if not outermost or not outermost[-1].absorbs(batch_range):
            outermost.append(batch_range)
    return outermost
