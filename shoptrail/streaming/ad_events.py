"""Event-level streaming jobs for ad clicks: ingestion, deduplication, order matching and burst detection."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_set, count, lit, struct

from shoptrail.analytics.ads import join_clicks_to_orders
from shoptrail.functions.times import HOUR_MS
from shoptrail.operators.gaps import aggregate_event_spans, split_at_gaps
from shoptrail.operators.joins import lookup_join, shuffle_partitions
from shoptrail.sinks.parquet import read_or_empty, overwrite_partitions, replace_table
from shoptrail.sinks.stores import BatchLog, CounterStore
from shoptrail.sources.ad_lines import (
    CLICK_COLUMNS,
    CLICK_SCHEMA,
    REJECT_SCHEMA,
    parse_clicks,
    rejected_lines,
)
from shoptrail.sources.literals import literal_table
from shoptrail.streaming.job import StreamJob
from shoptrail.workspace import (
    Folder,
    freeing_scratch,
    materialize,
    run_concurrently,
    scratch_folder,
)


class AdIngest(StreamJob):
    """Parses raw messages into a click table partitioned by day, and quarantines invalid messages."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.quarantine = BatchLog(spark, f"{store}/quarantine", REJECT_SCHEMA)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.check_not_ahead(batch_id)
        # Partition by day and batch so that writes are idempotent: a retried batch overwrites its own partitions.
        clicks = parse_clicks(batch).select(
            *CLICK_COLUMNS, lit(batch_id).alias("batch")
        )
        run_concurrently(
            self.spark,
            lambda: overwrite_partitions(
                clicks, f"{self.store}/clicks", ["day", "batch"]
            ),
            lambda: self.quarantine.append(rejected_lines(batch), batch_id),
        )

    def clicks(self) -> DataFrame:
        """Return the current contents of the parsed click table."""
        return read_or_empty(self.spark, f"{self.store}/clicks", CLICK_SCHEMA).select(
            *CLICK_COLUMNS
        )


class UniqueClicks(StreamJob):
    """Deduplicates clicks, emitting each one in the batch in which it first arrives.

    ``dropDuplicates`` would send every duplicate of a click to one task. An aggregation combines them map-side
    before the shuffle instead. A click is new when its running count equals its count in the current batch.
    """

    output_mode = "update"
    _CLICK = ("ts", "area", "city", "user_id", "ad_id")

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema = "ts bigint, area string, city string, user_id string, ad_id string, first_batch int"
        self.clicks = BatchLog(spark, f"{store}/clicks", schema)

    def plan(self, messages: DataFrame) -> DataFrame:
        clicks = parse_clicks(messages)
        running_counts = clicks.groupBy(*self._CLICK).agg(
            F.min("batch_no").alias("first_batch"), count("*").alias("copies")
        )
        return running_counts.unionByName(
            clicks.select(*self._CLICK, lit(-1).alias("copies")),
            allowMissingColumns=True,
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        first_batch = coalesce(F.min("first_batch"), lit(batch_id)).alias("first_batch")
        clicks = batch.groupBy(*self._CLICK).agg(
            first_batch, F.sum("copies").alias("earlier_copies")
        )
        self.clicks.append(clicks.filter("earlier_copies = 0"), batch_id)


class OrderMatches(StreamJob):
    """Joins the ad stream with the action stream, emitting each order placed shortly after a click.

    Either side may arrive first and the other arbitrarily late, so both stay in the state store without expiry.
    Salting spreads a skewed user's clicks across tasks, but replicates that user's orders once per salt. Each user
    therefore gets one salt per state partition their share of the click backlog would fill, which is one for nearly
    all users. The count is capped at ``salts``, which by default grows with the square root of the partition count.

    Salt counts are fixed on the first start and saved next to the checkpoint. Use ``busy_users`` for hot keys that
    should get the maximum even if the backlog shows no skew. Salting never changes the join result.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        within_ms: int = HOUR_MS,
        salts: int | None = None,
        busy_users: Collection[str] = (),
    ):
        super().__init__(spark, store)
        self._within_ms = within_ms
        self._salts = salts
        self._busy_users = busy_users
        schema = "msg_id bigint, ad_id string, user_id bigint, session_id string, action_time string, lag_ms bigint"
        self.matches = BatchLog(spark, f"{store}/matches", schema)

    def plan(self, messages: DataFrame, actions: DataFrame) -> DataFrame:
        marker_dir = Folder(self.spark, f"{self.store}/salts")
        user_salts_path = f"{self.store}/user_salts"
        clicks = parse_clicks(messages)
        num_partitions = shuffle_partitions(messages)
        if not marker_dir.names():
            max_salts = self._salts or math.ceil(3 * math.sqrt(num_partitions))
            skewed_users = self._filled_partitions(
                clicks, num_partitions
            ) | dict.fromkeys(self._busy_users, max_salts)
            capped_salts = [
                (user_id, min(num_salts, max_salts))
                for user_id, num_salts in skewed_users.items()
            ]
            replace_table(
                literal_table(self.spark, capped_salts, "user_id string, salts int"),
                user_salts_path,
            )
            marker_dir.touch(str(max_salts))
        if Folder(self.spark, user_salts_path).exists():
            salts = dict(self.spark.read.parquet(user_salts_path).collect())
        else:
            # If the store has no per-user salt table, every user gets the maximum salt count.
            (salts,) = map(int, filter(str.isdigit, marker_dir.names()))
        return join_clicks_to_orders(clicks, actions, salts, self._within_ms)

    def _filled_partitions(
        self, clicks: DataFrame, num_partitions: int
    ) -> dict[str, int]:
        """Return how many partitions each user's share of a backlog batch would fill, for users exceeding one."""
        partitions_by_user: dict[str, int] = {}

        @freeing_scratch()
        def measure_skew(batch: DataFrame, _: int) -> None:
            counts = materialize(batch.groupBy("user_id").count())
            partitions_needed = ceil(
                col("count") * num_partitions / counts.agg(F.sum("count")).scalar()
            )
            for user_id, partition_count in (
                counts.select("user_id", partitions_needed.alias("fills"))
                .filter("fills > 1")
                .collect()
            ):
                partitions_by_user[user_id] = max(
                    partitions_by_user.get(user_id, 1), partition_count
                )

        writer = (
            clicks.select("user_id")
            .writeStream.foreachBatch(measure_skew)
            .trigger(availableNow=True)
        )
        query = writer.option(
            "checkpointLocation", scratch_folder(self.spark, "busy-users")
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return partitions_by_user

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self.matches.append(batch, batch_id)


class ClickBursts(StreamJob):
    """Sessionizes each user's clicks into runs in which consecutive clicks are at most ``gap_ms`` apart.

    The store counts clicks per run and ad, including short runs, since a late click can extend or merge any of them.
    Each batch merges its clicks with nearby stored runs, adds the merged runs and retracts the ones
    they replace. A session window would instead sort all of a user's clicks in one task.

    Stored runs are split at midnight, so a batch reads only the days of its own clicks. `bursts` merges across days.
    """

    def __init__(self, spark: SparkSession, store: str, gap_ms: int = 60_000):
        super().__init__(spark, store)
        self._gap_ms = gap_ms
        key_schema = (
            "day string, user_id string, first bigint, last bigint, ad_id string"
        )
        self._runs = CounterStore(
            spark, f"{store}/runs", key_schema, "weight bigint", period="day"
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return parse_clicks(messages).select(
            struct("day", "user_id").alias("user_day"), "ad_id", "ts"
        )

    @freeing_scratch()
    def publish(self, batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        new_spans = aggregate_event_spans(
            batch, "user_day", "ad_id", col("ts"), self._gap_ms
        )
        new_spans = materialize(
            new_spans.observe(observation, collect_set("user_day.day").alias("days"))
        )
        stored_runs = self._runs.increments(
            before=batch_id, periods=observation.get["days"]
        )
        stored_runs = stored_runs.withColumn("user_day", struct("day", "user_id"))
        self._runs.upsert(
            self._changes(new_spans, stored_runs).select("*", "user_day.*"), batch_id
        )

    def _changes(self, new_spans: DataFrame, stored_runs: DataFrame) -> DataFrame:
        time_bounds = new_spans.groupBy("user_day.day", "user_day.user_id").agg(
            (F.min("first") - self._gap_ms).alias("since"),
            (F.max("last") + self._gap_ms).alias("until"),
        )
        overlaps_bounds = (col("last") >= col("since")) & (col("first") <= col("until"))
        candidate_runs = _net_increments(
            lookup_join(stored_runs, time_bounds, ["day", "user_id"]).filter(
                overlaps_bounds
            )
        )
        merged = split_at_gaps(
            new_spans.unionByName(candidate_runs), "user_day", "ad_id", self._gap_ms
        ).drop("run_no")
        return _net_increments(
            merged.unionByName(candidate_runs.withColumn("weight", -col("weight")))
        )

    def bursts(self, min_clicks: int = 5) -> DataFrame:
        """Return the current runs with at least ``min_clicks`` clicks."""
        return (
            split_at_gaps(
                self._runs.read().filter(col("weight") > 0),
                "user_id",
                "ad_id",
                self._gap_ms,
            )
            .groupBy(
                "user_id", col("first").alias("first_ms"), col("last").alias("last_ms")
            )
            .agg(F.sum("weight").alias("click_count"), count("*").alias("ad_count"))
            .filter(col("click_count") >= min_clicks)
        )


def _net_increments(increments: DataFrame) -> DataFrame:
    runs = increments.groupBy("user_day", "first", "last", "ad_id").agg(
        F.sum("weight").alias("weight")
    )
    return runs.filter(col("weight") != 0)
