"""Streaming sources. Every ad message source uses the schema of the ``ads_log`` table."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft
from pyspark.sql.types import StructType

from shoptrail.workspace import Folder

LATEST, EARLIEST = "latest", "earliest"
BACKLOG_BYTES_PER_BATCH = 64 * 2**30
BACKLOG_MESSAGES_PER_BATCH = 100_000_000
_PARTITION_BITS = 16


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path``, optionally limiting each micro-batch to ``bytes_per_batch``."""
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def text_messages(
    spark: SparkSession, path: str, bytes_per_batch: int = BACKLOG_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the lines of the text files under ``path`` as ad messages with null ``msg_id`` and ``batch_no``."""
    lines = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch).text(path)
    return lines.select(
        lit(None).cast("long").alias("msg_id"),
        lit(None).cast("int").alias("batch_no"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line"),
    )


class StartPosition:
    """The starting position, `EARLIEST` or `LATEST`, of the job in ``store`` for the file stream under ``path``.

    Like Kafka's ``startingOffsets``, it only applies on the job's first start. `LATEST` skips the files that already
    exist at that point, without opening them. Later starts resume where the job left off.
    """

    def __init__(
        self, spark: SparkSession, store: str, path: str, starting: str = LATEST
    ):
        if starting not in (LATEST, EARLIEST):
            raise ValueError(f"starting must be {LATEST} or {EARLIEST}")
        self._spark = spark
        self._record = f"{store}/skipped_files"
        self._path = path
        self._starting = starting

    def apply(self, stream: DataFrame) -> DataFrame:
        """Filter out the files in ``stream`` that precede the starting position."""
        skipped_paths = self._skipped()
        return (
            stream.filter(~col("_metadata.file_path").isin(skipped_paths))
            if skipped_paths
            else stream
        )

    def skipped_files(self) -> list[str]:
        return list(map(unquote, self._skipped()))

    def _skipped(self) -> list[str]:
        if not Folder(self._spark, self._record).is_finished_write():
            should_skip = (
                self._starting == LATEST
                and Folder(self._spark, self._path).has_matches()
            )
            files_to_skip = self._spark.read.format("binaryFile").load(
                [self._path] if should_skip else []
            )
            files_to_skip.select("_metadata.file_path").write.mode("overwrite").parquet(
                self._record
            )
        return [
            row.file_path
            for row in self._spark.read.schema("file_path string")
            .parquet(self._record)
            .collect()
        ]


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = LATEST,
    messages_per_batch: int = BACKLOG_MESSAGES_PER_BATCH,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream ad messages from a Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``starting_offsets`` only applies on a job's first start; later runs resume from the checkpoint. Each micro-batch
    is limited to ``messages_per_batch``. ``options`` are passed to the connector, e.g. ``minPartitions``. Those
    prefixed with ``kafka.`` are forwarded to the consumer, e.g. ``kafka.group.id`` or ``kafka.security.protocol``.
    """
    reader_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(messages_per_batch),
        **(options or {}),
    }
    return messages_from_records(
        spark.readStream.load(format="kafka", **reader_options)
    )


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ad messages. ``batch_no`` is null, so jobs assign their own batch numbers."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_id"),
        lit(None).cast("int").alias("batch_no"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("line"),
    )
