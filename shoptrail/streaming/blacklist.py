"""Streaming ad-click job: blacklist abusive users and aggregate the clicks of all other users.

All running counts are kept in Spark's state store, so a micro-batch contains only the counters it updates. Apart from
its own messages, a batch reads the blacklist and the top ads for its days, but never a persisted counter.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from shoptrail.analytics import counter_dumps
from shoptrail.analytics.abuse import BAN_THRESHOLD
from shoptrail.analytics.ads import AREA_TOTAL_KEY, CITY_TOTAL_KEY, USER_COUNTER_KEY
from shoptrail.functions.formats import compose_key
from shoptrail.operators.joins import HOT_SHARE, fits_broadcast
from shoptrail.sinks.stores import BatchLog, LatestValueStore, RefreshableTable
from shoptrail.sources.ad_lines import CLICK_COLUMNS, CLICK_SCHEMA, parse_messages
from shoptrail.sources.streams import file_stream
from shoptrail.streaming.ad_totals import (
    CITY_TOTAL_KEYS,
    USER_COUNTER_KEYS,
    RunningRankings,
)
from shoptrail.streaming.job import StreamJob
from shoptrail.workspace import coalesce_by_row_count, run_concurrently

# Values of the ``part`` column: the outcome for message rows, and the counter type for updated counter rows.
REJECTED, DROPPED, ADMITTED = OUTCOMES = "rejected", "dropped", "admitted"
PER_USER = "per_user"
PER_CITY = "per_city"
PER_AREA = "per_area"
OVERALL = "overall"
COUNTER_KEYS = {
    PER_USER: USER_COUNTER_KEY,
    PER_CITY: CITY_TOTAL_KEY,
    PER_AREA: AREA_TOTAL_KEY,
    OVERALL: (),
}

# Key names expected by downstream consumers of the key-value store.
BLACKLIST_KEY = "blacklist"
USER_COUNTERS_KEY = "user:day:adsclick"
CITY_TOTALS_KEY = "day:area:city:adsCount"
RANKINGS_KEY_PREFIX = "area:ads:top3"

_INCREMENT_SCHEMA = "part string, key array<string>, click_count bigint"
_JOURNAL_SCHEMA = f"{CLICK_SCHEMA}, batch_no int, line string, reason string, {_INCREMENT_SCHEMA}, raised_us bigint"


class Batch(NamedTuple):
    """Metadata and rows of a micro-batch that has been written to the journal.

    ``clock_us`` is the latest arrival time so far, and ``total`` is the cumulative number of admitted clicks. ``rows``
    holds the batch's journal entries, and ``size`` is their count. 13-digit timestamps limit ``days`` to fewer than
    116,000 distinct values.
    """

    batch_id: int
    batch_no: int
    days: list[str]
    clock_us: int | None
    total: int | None
    counters_at_threshold: int
    rows: DataFrame
    size: int


class BlacklistJob(StreamJob):
    """Permanently bans users who reach ``threshold`` clicks on one ad in one day, effective from the next batch.

    The filter's output updates the blacklist that the filter reads. This feedback loop goes through the persisted
    blacklist, which is reloaded for every batch. ``journal`` records each batch by ``part``: every message with its
    outcome, and the new value of every updated counter.
    """

    output_mode = "update"
    BAN_COLUMNS = "ban_batch int"

    def __init__(self, spark: SparkSession, store: str, threshold: int = BAN_THRESHOLD):
        super().__init__(spark, store)
        self.threshold = threshold
        self.journal = BatchLog(spark, f"{store}/journal", _JOURNAL_SCHEMA)
        self.user_counters = LatestValueStore(
            spark, f"{store}/user_counters", USER_COUNTER_KEYS, "click_count bigint"
        )
        self.blacklist = LatestValueStore(
            spark, f"{store}/blacklist", "user_id string", self.BAN_COLUMNS
        )
        self._busiest_banned = RefreshableTable(
            spark, f"{store}/busiest_banned", "user_id string"
        )
        self._carried = f"{store}/carried_counters"

    def take_over(
        self,
        blacklist: DataFrame,
        user_counter_dump: DataFrame,
        *other_counters: DataFrame,
    ) -> None:
        """Bootstrap from a previous run's bans and counters. No-op if the store is already in use."""
        if self.has_started():
            return
        counters = counter_dumps.user_counters(user_counter_dump).withColumn(
            "key", array(*USER_COUNTER_KEY)
        )
        increments = counters.select(lit(PER_USER).alias("part"), "key", "click_count")
        run_concurrently(
            self.spark,
            lambda: self.blacklist.seed(blacklist.select("user_id").distinct()),
            lambda: reduce(DataFrame.union, other_counters, increments)
            .write.mode("overwrite")
            .parquet(self._carried),
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        classified = self._screened(parse_messages(messages))
        arrival_us = zeroifnull(unix_micros("received_at")).alias("raised_us")
        counters = (
            classified.select(inline(array(*self.increments())), arrival_us)
            .filter(col("part").isNotNull())
            .unionByName(
                file_stream(
                    self.spark, f"{self._carried}/*.parquet", _INCREMENT_SCHEMA
                ),
                allowMissingColumns=True,
            )
            .groupBy("part", "key")
            .agg(
                F.sum("click_count").alias("click_count"),
                F.max("raised_us").alias("raised_us"),
            )
        )
        return classified.unionByName(counters, allowMissingColumns=True)

    def increments(self) -> list[Column]:
        """Return the counter increments contributed by each classified message."""
        return [
            increment(OVERALL, amount=is_part(ADMITTED)),
            when(is_part(ADMITTED), increment(PER_USER)),
        ]

    def prepare(self) -> None:
        """Roll back the bans of an uncommitted batch, so that its retry is filtered against the same blacklist."""
        batch_id = self.next_batch_id()
        self.journal.check_not_ahead(batch_id)
        self.blacklist.retract(batch_id)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        aggs = {
            "batch_no": coalesce(F.max("batch_no"), lit(batch_id)),
            "days": collect_set(when(is_part(ADMITTED), col("day"))),
            "clock_us": F.max("raised_us"),
            "total": F.max(when(is_part(OVERALL), col("click_count"))),
            "counters_at_threshold": count_if(self._is_abuse()),
            "size": F.count("*"),
        }
        self.journal.append(
            batch_df.observe(
                observation, *[agg.alias(name) for name, agg in aggs.items()]
            ),
            batch_id,
        )
        metrics = observation.get
        journal_df = coalesce_by_row_count(
            self.journal.read_batch(batch_id), metrics["size"]
        )
        self.update(
            Batch(
                batch_id, rows=journal_df, **{**metrics, "days": list(metrics["days"])}
            )
        )

    def update(self, batch: Batch) -> None:
        """Apply a journaled batch to the persisted results."""
        run_concurrently(
            self.spark,
            *[
                partial(step, batch)
                for step in (*self.steps(), self._prepare_next_screening)
            ],
        )

    def steps(self) -> list[Callable[[Batch], None]]:
        """Return the update steps that can run concurrently with each other and with the blacklist update."""
        return [partial(self.store_counters, self.user_counters, PER_USER)]

    def store_counters(
        self, store: LatestValueStore, counter_type: str, batch: Batch
    ) -> None:
        store.upsert(self.changed_counters(counter_type, batch), batch.batch_id)

    def update_bans(self, batch: Batch) -> None:
        if batch.counters_at_threshold:
            self.blacklist.upsert(
                self.abusers(batch).withColumn("ban_batch", lit(batch.batch_no)),
                batch.batch_id,
            )

    def changed_counters(self, counter_type: str, batch: Batch) -> DataFrame:
        """Return the counters of ``counter_type`` updated by the batch, with their running ``click_count``."""
        key_cols = [
            col("key")[index].alias(name)
            for index, name in enumerate(COUNTER_KEYS[counter_type])
        ]
        return batch.rows.filter(is_part(counter_type)).select(*key_cols, "click_count")

    def abusers(self, batch: Batch) -> DataFrame:
        """Return the users with a counter that was incremented in this batch and is at or above the threshold."""
        violations = batch.rows.filter(self._is_abuse())
        return violations.select(
            col("key")[USER_COUNTER_KEY.index("user_id")].alias("user_id")
        ).distinct()

    def _is_abuse(self) -> Column:
        return (
            is_part(PER_USER)
            & col("raised_us").isNotNull()
            & (col("click_count") >= self.threshold)
        )

    def _screened(self, messages: DataFrame) -> DataFrame:
        """Classify each message as rejected, dropped or admitted in the ``part`` column.

        Spark broadcasts the blacklist while it is small, and otherwise shuffles the batch by user. To avoid skew, the
        previous batch's most active banned users (hot keys) are matched in a separate broadcast join. Their messages,
        like rejected lines, get salted join keys, which contain a comma and so cannot match a real user ID.
        """
        hot_users = self._busiest_banned.read().withColumn("is_busiest", lit(True))
        banned = self.blacklist.follow().select(col("user_id").alias("listed"))
        is_rejected = col("reason").isNotNull()
        is_hot = col("is_busiest").isNotNull()
        salted_key = concat(
            lit(","), F.hash("msg_id", "received_at", "ts", "line").cast("string")
        )
        join_key = when(is_rejected | is_hot, salted_key).otherwise(col("user_id"))
        outcome = (
            when(is_rejected, REJECTED)
            .when(is_hot | col("listed").isNotNull(), DROPPED)
            .otherwise(ADMITTED)
        )
        flagged = messages.join(broadcast(hot_users), "user_id", "left")
        return flagged.join(banned, join_key == col("listed"), "left").select(
            *messages.columns, outcome.alias("part")
        )

    def _prepare_next_screening(self, batch: Batch) -> None:
        self.update_bans(batch)
        self._note_busiest_banned(batch)

    def _note_busiest_banned(self, batch: Batch) -> None:
        if (
            fits_broadcast(self.blacklist.follow().select("user_id"))
            and not self._busiest_banned.read().inputFiles()
        ):
            return
        dropped_counts = batch.rows.filter(is_part(DROPPED)).groupBy("user_id").count()
        still_banned = dropped_counts.join(
            self.blacklist.read(), "user_id", "left_semi"
        )
        self._busiest_banned.replace(
            still_banned.orderBy(desc("count"))
            .limit(round(1 / HOT_SHARE))
            .drop("count")
        )

    def admitted_clicks(self) -> DataFrame:
        """Return the clicks that passed the blacklist filter, for downstream jobs."""
        return self.journal.read().filter(is_part(ADMITTED)).select(*CLICK_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the raw lines that could not be parsed as clicks, with their rejection reasons."""
        return (
            self.journal.read()
            .filter(is_part(REJECTED))
            .select("msg_id", "batch_no", "line", "reason")
        )

    def bans(self) -> DataFrame:
        """Return each banned user with their ban batch and their admitted and dropped click counts."""
        banned = self.blacklist.read()
        count_cols = [f"{outcome}_clicks" for outcome in (ADMITTED, DROPPED)]
        click_counts = (
            self.journal.read()
            .filter(is_part(ADMITTED, DROPPED))
            .groupBy("user_id")
            .agg(*outcome_counts())
        )
        # Spark pushes the semi-join below the aggregation whenever it can broadcast the blacklist.
        banned_counts = click_counts.join(banned, "user_id", "left_semi").select(
            "user_id", *count_cols
        )
        return banned.join(banned_counts, "user_id", "left").fillna(0, count_cols)


class AdClickJob(BlacklistJob):
    """Extends the blacklist job with daily totals and area rankings of admitted clicks, which are never retracted.

    If ``feed_changes`` is set, each batch also appends its changed key-value entries to ``change_feed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        threshold: int = BAN_THRESHOLD,
        feed_changes: bool = False,
    ):
        super().__init__(spark, store, threshold)
        self._feed_changes = feed_changes
        self.totals = LatestValueStore(
            spark, f"{store}/totals", CITY_TOTAL_KEYS, "click_count bigint"
        )
        self.rankings = RunningRankings(spark, store)
        feed_schema = "batch_no int, store_key string, field string, content string"
        self.change_feed = BatchLog(spark, f"{store}/change_feed", feed_schema)

    def increments(self) -> list[Column]:
        return [
            *super().increments(),
            *[
                when(is_part(ADMITTED), increment(part))
                for part in (PER_CITY, PER_AREA)
            ],
        ]

    def steps(self) -> list[Callable[[Batch], None]]:
        return [
            self._update_rankings,
            *super().steps(),
            partial(self.store_counters, self.totals, PER_CITY),
        ]

    def update(self, batch: Batch) -> None:
        super().update(batch)
        if self._feed_changes:
            changes = self._entries(lambda store: store.changes(batch.batch_id))
            self.change_feed.append(
                changes.withColumn("batch_no", lit(batch.batch_no)), batch.batch_id
            )

    def _update_rankings(self, batch: Batch) -> None:
        self.rankings.advance(
            self.changed_counters(PER_AREA, batch),
            batch.days,
            batch.batch_id,
            batch.size,
        )

    def key_value_export(self) -> DataFrame:
        """Return all results as (``store_key``, ``field``, ``content``) rows for loading into a key-value store."""
        return self._entries(LatestValueStore.read)

    def _entries(
        self, read_store: Callable[[LatestValueStore], DataFrame]
    ) -> DataFrame:
        count = col("click_count").cast("string")
        entry_dfs = [
            read_store(self.blacklist).select(lit(BLACKLIST_KEY), "user_id", lit("1")),
            read_store(self.user_counters).select(
                lit(USER_COUNTERS_KEY), compose_key(*USER_COUNTER_KEY), count
            ),
            read_store(self.totals).select(
                lit(CITY_TOTALS_KEY), compose_key(*CITY_TOTAL_KEY), count
            ),
            read_store(self.rankings.latest).select(
                compose_key(lit(RANKINGS_KEY_PREFIX), "day"), "area", "top_ads"
            ),
        ]
        return reduce(DataFrame.union, entry_dfs).toDF("store_key", "field", "content")


def is_part(*parts: str) -> Column:
    return col("part").isin(*parts)


def increment(counter_type: str, *key: Column, amount: Column | None = None) -> Column:
    """Build a struct that adds ``amount`` (default 1) to a counter. ``key`` defaults to its `COUNTER_KEYS` entry."""
    key_array = array(*(key or COUNTER_KEYS[counter_type])).cast("array<string>")
    amount = lit(1) if amount is None else amount
    return struct(
        lit(counter_type).alias("part"),
        key_array.alias("key"),
        amount.cast("long").alias("click_count"),
    )


def outcome_counts() -> list[Column]:
    """Return the ``rejected_lines``, ``dropped_clicks`` and ``admitted_clicks`` aggregates for the journal."""
    names = ("rejected_lines", "dropped_clicks", "admitted_clicks")
    return [
        count_if(is_part(outcome)).alias(name) for outcome, name in zip(OUTCOMES, names)
    ]
