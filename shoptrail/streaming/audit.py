"""Exactly-once auditing for the ad-click job: a per-batch ledger, plus restart and outage simulations."""

from __future__ import annotations

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shoptrail.analytics.abuse import BAN_THRESHOLD
from shoptrail.sinks.stores import BatchLog
from shoptrail.sources.replay import Replay
from shoptrail.sources.streams import LATEST, StartPosition
from shoptrail.streaming.blacklist import (
    OUTCOMES,
    AdClickJob,
    Batch,
    BlacklistJob,
    is_part,
    outcome_counts,
)
from shoptrail.workspace import coalesce_by_row_count

_LEDGER_SCHEMA = (
    "batch_no int, rejected_lines bigint, dropped_clicks bigint, admitted_clicks bigint, "
    "new_bans bigint, stored_total bigint"
)


class AuditedAdClickJob(AdClickJob):
    """An ad-click job that also writes one ``ledger`` row per non-empty batch.

    ``stored_total`` is the grand total, tracked in the state store alongside the per-key totals. It equals the clicks
    admitted so far only if none was lost or double-counted. `check_totals` reconciles it with the stored table.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        threshold: int = BAN_THRESHOLD,
        feed_changes: bool = False,
    ):
        super().__init__(spark, store, threshold, feed_changes)
        self.ledger = BatchLog(spark, f"{store}/ledger", _LEDGER_SCHEMA)
        self._outcomes = Observation()

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Count the messages by outcome as they are written to the journal."""
        self._outcomes = Observation()
        super().publish(batch.observe(self._outcomes, *outcome_counts()), batch_id)

    def update(self, batch: Batch) -> None:
        super().update(batch)
        if batch.total is None:
            return
        new_bans = coalesce_by_row_count(
            self.blacklist.changes(batch.batch_id), batch.counters_at_threshold
        )
        ledger_entry = new_bans.agg(
            lit(batch.batch_no).alias("batch_no"),
            *[
                lit(count).cast("long").alias(name)
                for name, count in self._outcomes.get.items()
            ],
            F.count("user_id").alias("new_bans"),
            lit(batch.total).cast("long").alias("stored_total"),
        )
        self.ledger.append(ledger_entry, batch.batch_id)

    def check_totals(self) -> None:
        """Raise an error if the sum of the stored totals differs from the ledger. Requires a full table scan."""
        table_total = self.totals.read().agg(F.sum("click_count")).first()[0] or 0
        ledger_total = self.ledger.read().agg(F.max("stored_total")).first()[0] or 0
        if table_total != ledger_total:
            raise RuntimeError(
                f"the totals in {self.store} add up to {table_total}, but the ledger says {ledger_total}"
            )


class _InterruptedJob(AuditedAdClickJob):
    """Injects a failure after the batch is written but before Spark commits it to the checkpoint."""

    interrupted = False

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        super().publish(batch, batch_id)
        self.interrupted = True
        raise InterruptedError("planned stop of the restart drill")


def simulate_restart(
    spark: SparkSession, archive: Replay, store: str, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Replay half of the archive, inject a failure, finish with a new job, and return the ledger.

    The new job recovers from ``store`` alone, and Spark reprocesses the last written batch.
    Spark logs the injected failure as an error.
    """
    if archive.pending:
        AuditedAdClickJob(spark, store, threshold).replay(
            archive, math.ceil(len(archive.pending) / 2) - 1
        )
        failing_job = _InterruptedJob(spark, store, threshold)
        try:
            failing_job.replay(archive, 1)
        except StreamingQueryException:
            if not failing_job.interrupted:
                raise
    restarted_job = AuditedAdClickJob(spark, store, threshold)
    restarted_job.replay(archive)
    restarted_job.check_totals()
    return restarted_job.ledger.read()


def simulate_outage(
    spark: SparkSession, topic: Replay, store: str, starting: str = LATEST
) -> DataFrame:
    """Subscribe to a topic after its first delivery, consume the second, then restart with the rest as a backlog.

    Return the batch that read each delivery (``read_in``) and the delivery's message counts by outcome.
    """
    position = StartPosition(spark, store, topic.path, starting)
    for num_deliveries in (1, 1, len(topic.pending)):
        for _ in range(min(num_deliveries, len(topic.pending))):
            topic.release_next()
        job = BlacklistJob(spark, store)
        job.catch_up(position.apply(topic.stream))
    skipped = (
        spark.read.schema(topic.schema)
        .parquet(*position.skipped_files())
        .select("batch_no")
    )
    messages = (
        job.journal.read_numbered()
        .filter(is_part(*OUTCOMES))
        .unionByName(skipped, allowMissingColumns=True)
    )
    return messages.groupBy("batch_no").agg(
        F.max("batch").cast("int").alias("read_in"),
        count_if(col("batch").isNull()).alias("skipped_messages"),
        *outcome_counts(),
    )
