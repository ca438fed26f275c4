"""Base classes for streaming jobs: starting a query, processing a backlog and replaying an archive."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.session import state_store_defaults
from shoptrail.sinks.stores import LatestValueStore
from shoptrail.sources.replay import Replay
from shoptrail.workspace import Folder


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and results under ``store`` on shared storage.

    A new instance on the same directory resumes from the checkpoint. Spark then retries any uncommitted
    batch, so `publish` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation, whose state Spark manages. Defaults to the unchanged input."""
        (stream,) = streams
        return stream

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of `plan`."""

    def prepare(self) -> None:
        """Hook called before each query start."""

    def has_started(self) -> bool:
        """Return whether any batch has started on this store."""
        return bool(Folder(self.spark, f"{self.store}/checkpoint/offsets").names())

    def next_batch_id(self) -> int:
        """Return the ID of the first batch that Spark has not committed."""
        commits = Folder(self.spark, f"{self.store}/checkpoint/commits").names()
        return max((int(name) + 1 for name in commits if name.isdigit()), default=0)

    def start(
        self, *streams: DataFrame, interval_s: float | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval_s`` seconds or, if None, stopping after the available input."""
        return self._start(streams, self.publish, interval_s)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, blocking until done."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(
        self, archive: Replay, max_deliveries: int | None = None, interval_s: float = 0
    ) -> None:
        """Replay up to ``max_deliveries`` pending deliveries (default all) in a single query, one batch each."""
        if archive.released or not archive.pending:
            self.catch_up(archive.stream)
        num_deferred = (
            0
            if max_deliveries is None
            else max(len(archive.pending) - max_deliveries, 0)
        )
        if len(archive.pending) == num_deferred:
            return

        def publish_and_release(batch_df: DataFrame, batch_id: int) -> None:
            self.publish(batch_df, batch_id)
            if len(archive.pending) > num_deferred:
                archive.release_next()

        archive.release_next()
        query = self._start([archive.stream], publish_and_release, interval_s)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _start(
        self,
        streams: Sequence[DataFrame],
        sink: Callable[[DataFrame, int], None],
        interval_s: float | None,
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if interval_s is None
            else {"processingTime": f"{interval_s} seconds"}
        )
        with state_store_defaults(self.spark, Folder(self.spark, self.store).uri()):
            self.prepare()
            return (
                self.plan(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.store}/checkpoint")
                .foreachBatch(sink)
                .trigger(**trigger)
                .start()
            )


class UpsertJob(StreamJob):
    """A streaming aggregation whose updated rows are upserted into ``results`` after each batch.

    There is no watermark, so late clicks are always counted and state is never evicted.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        keys: str,
        values: str = "click_count bigint",
    ):
        super().__init__(spark, store)
        self.results = LatestValueStore(spark, f"{store}/results", keys, values)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.results.upsert(batch_df, batch_id)
