"""Replay an archived table as a stream, preserving its original delivery batches."""

from __future__ import annotations

import time
from collections import deque

from pyspark.sql import Column, DataFrame

from shoptrail.workspace import Folder, scratch_folder, store_folder

_PREFIX = "delivery="


class Replay:
    """Stages ``rows`` partitioned by the integer ``delivery`` and releases them to a file stream one delivery at a time.

    Results such as bans depend on batch boundaries, so a replay has to reproduce them. Releasing a whole
    directory at a time preserves the boundaries while each delivery is still written and read in parallel.

    If the session has a store configured, released deliveries persist there and later replays skip them.
    With ``per_batch``, the stream reads a backlog that many whole deliveries at a time, oldest first.
    """

    def __init__(self, rows: DataFrame, delivery: Column, per_batch: int | None = None):
        self._spark = rows.sparkSession
        self.schema = rows.schema
        root = store_folder(self._spark, "replay") or scratch_folder(
            self._spark, "replay"
        )
        self._staged = scratch_folder(self._spark, "staged", root)
        self._released = f"{root}/released"
        Folder(self._spark, self._released).create()
        self.released = sorted(map(int, Folder(self._spark, self._released).names()))
        unreleased = rows.filter(~delivery.isin(self.released)).withColumn(
            "delivery", delivery
        )
        unreleased.write.partitionBy("delivery").parquet(self._staged)
        names = Folder(self._spark, self._staged).names()
        self.pending = deque(
            sorted(
                int(name[len(_PREFIX) :]) for name in names if name.startswith(_PREFIX)
            )
        )

        self.path = f"{self._released}/*"
        self._files_each = 0
        self._arrived_ms = 0
        reader = self._spark.readStream.schema(rows.schema)
        if per_batch and self.pending:
            self._files_each = max(
                len(self._files(f"{self._staged}/{_PREFIX}{delivery_id}"))
                for delivery_id in self.pending
            )
            reader = reader.option("maxFilesPerTrigger", per_batch * self._files_each)
        self.stream = reader.parquet(self.path)

    def release_next(self) -> int:
        """Make the pending delivery with the lowest ID visible to the stream, and return its ID.

        No query may be listing files during the call, since directory moves are not atomic on every file system.
        """
        delivery_id = self.pending.popleft()
        Folder(self._spark, f"{self._staged}/{_PREFIX}{delivery_id}").move_to(
            f"{self._released}/{delivery_id}"
        )
        if self._files_each:
            self._line_up(f"{self._released}/{delivery_id}")
        self.released.append(delivery_id)
        return delivery_id

    def _line_up(self, path: str) -> None:
        """Pad a delivery to a fixed file count and advance its mtimes, as the source batches by count in mtime order."""
        self._arrived_ms = max(self._arrived_ms + 1_000, time.time_ns() // 1_000_000)
        file_names = self._files(path)
        for name in [
            *file_names,
            *[f"empty-{index}" for index in range(len(file_names), self._files_each)],
        ]:
            Folder(self._spark, path).touch(name, self._arrived_ms)

    def _files(self, path: str) -> list[str]:
        return [
            name
            for name in Folder(self._spark, path).names()
            if name.endswith(".parquet")
        ]
