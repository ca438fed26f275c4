"""Variants of the ad-click job with time-based expiry: temporary bans and counter archival."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    split_part,
    unix_date,
    when,
    zeroifnull,
)

from shoptrail.analytics.abuse import BAN_THRESHOLD
from shoptrail.analytics.ads import CITY_TOTAL_KEY, USER_COUNTER_KEY
from shoptrail.functions.formats import compose_key
from shoptrail.functions.times import DAY_MS, parse_date
from shoptrail.sinks.stores import BatchLog, LatestValueStore
from shoptrail.streaming.blacklist import (
    ADMITTED,
    DROPPED,
    OVERALL,
    PER_USER,
    Batch,
    BlacklistJob,
    increment,
    is_part,
)
from shoptrail.workspace import run_concurrently

BAN, RELEASE = "ban", "release"
_DAY_US = DAY_MS * 1_000
_STORE_KEYS = {"user": USER_COUNTER_KEY, "city": CITY_TOTAL_KEY}


class ExpiringBlacklistJob(BlacklistJob):
    """Expires a ban ``ban_ttl_ms`` after the last batch in which the user abused an ad.

    Dropped clicks also count, so continued abuse extends the ban. The latest arrival time is used as the clock.
    ``ledger`` records one row per ban and per release.
    """

    BAN_COLUMNS = "ban_batch int, last_abuse_batch int, last_abuse_us bigint"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        threshold: int = BAN_THRESHOLD,
        ban_ttl_ms: int = 2 * DAY_MS,
    ):
        if ban_ttl_ms <= 0:
            raise ValueError("quiet_ms must be positive")
        super().__init__(spark, store, threshold)
        self._quiet_ms = ban_ttl_ms
        ledger_schema = "event string, batch_no int, user_id string, ban_batch int, last_abuse_batch int"
        self.ledger = BatchLog(spark, f"{store}/ledger", ledger_schema)

    def increments(self) -> list[Column]:
        return [
            increment(OVERALL, amount=is_part(ADMITTED)),
            when(is_part(ADMITTED, DROPPED), increment(PER_USER)),
        ]

    def update_bans(self, batch: Batch) -> None:
        is_abuser = col("abuses").isNotNull()
        batch_no = lit(batch.batch_no)
        now_us = lit(batch.clock_us).cast("long")
        changes = (
            self.blacklist.read(before=batch.batch_id)
            .withColumn("listed", lit(True))
            .join(
                self.abusers(batch).withColumn("abuses", lit(True)), "user_id", "full"
            )
            .filter(
                is_abuser | (now_us - col("last_abuse_us") >= self._quiet_ms * 1_000)
            )
            .select(
                "user_id",
                when(col("listed"), col("ban_batch"))
                .otherwise(batch_no)
                .alias("ban_batch"),
                when(is_abuser, batch_no)
                .otherwise(col("last_abuse_batch"))
                .alias("last_abuse_batch"),
                now_us.alias("last_abuse_us"),
                when(~is_abuser, RELEASE)
                .when(col("listed").isNull(), BAN)
                .alias("event"),
                batch_no.alias("batch_no"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.blacklist.upsert(
                changes, batch.batch_id, remove=_is_event(RELEASE)
            ),
            lambda: self.ledger.append(
                changes.filter(col("event").isNotNull()), batch.batch_id
            ),
        )

    def bans(self) -> DataFrame:
        """Return each ban with its last abuse batch, its ``release_batch`` if any, and its dropped click count."""
        active_bans = self.blacklist.read().select(
            "user_id", "ban_batch", "last_abuse_batch"
        )
        ban_periods = (
            self.ledger.read_numbered()
            .unionByName(active_bans, allowMissingColumns=True)
            .groupBy("user_id", "ban_batch")
            .agg(
                F.max("last_abuse_batch").alias("last_abuse_batch"),
                F.max(when(_is_event(RELEASE), col("batch_no"))).alias("release_batch"),
                *[
                    F.max(when(_is_event(event), col("batch"))).alias(f"{event}_id")
                    for event in (BAN, RELEASE)
                ],
            )
        )
        dropped_counts = (
            self.journal.read_numbered()
            .filter(is_part(DROPPED))
            .groupBy("user_id", "batch")
            .count()
        )
        is_outside_ban = (col("batch") <= col("ban_id")) | (
            col("batch") > col("release_id")
        )
        return (
            ban_periods.join(dropped_counts, "user_id", "left")
            .groupBy("user_id", "ban_batch", "last_abuse_batch", "release_batch")
            .agg(
                F.sum(when(is_outside_ban, 0).otherwise(zeroifnull("count"))).alias(
                    "dropped_clicks"
                )
            )
        )


class ArchivingJob(BlacklistJob):
    """Stores user and city counters by composite key in two tiers: the last ``retention_days`` days in ``live``, and
    older days in ``archive``. Keys without a valid date stay in ``live``.

    Each batch upserts its updated counters into the tier for their day. The live store is read only when the arrival
    date advances, and only for the newly expired days, so ``retention_days`` must not change for an existing store.
    Spark's state retains every count, so a late click increments an archived counter and can still trigger a ban.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        threshold: int = BAN_THRESHOLD,
        retention_days: int = 2,
    ):
        super().__init__(spark, store, threshold)
        self._keep_days = retention_days
        self._previous: Batch | None = None
        schemas = "day_no int, store string, entry_key string", "counter_value bigint"
        self.live = LatestValueStore(spark, f"{store}/live", *schemas)
        self.archive = LatestValueStore(spark, f"{store}/archive", *schemas)

    def take_over_stores(
        self, blacklist: DataFrame, user_dump: DataFrame, city_dump: DataFrame
    ) -> None:
        """Bootstrap from a previous run's bans and both counter dumps. No-op if the store is already in use."""
        dumps = zip(_STORE_KEYS, (user_dump, city_dump))
        initial_counters = [
            dump.select(lit(name), array("counter_key"), "counter_value")
            for name, dump in dumps
        ]
        self.take_over(blacklist, user_dump, *initial_counters)

    def increments(self) -> list[Column]:
        store_increments = [
            increment(name, compose_key(*key)) for name, key in _STORE_KEYS.items()
        ]
        return [
            *super().increments(),
            *[when(is_part(ADMITTED), expr) for expr in store_increments],
        ]

    def steps(self) -> list[Callable[[Batch], None]]:
        return [self._store_in_tiers]

    def _store_in_tiers(self, batch: Batch) -> None:
        day_position = coalesce(
            *[
                when(is_part(name), key.index("day") + 1)
                for name, key in _STORE_KEYS.items()
            ]
        )
        changes = (
            batch.rows.filter(is_part(*_STORE_KEYS))
            .withColumn("day", split_part(col("key")[0], lit(":"), day_position))
            .select(unix_date(parse_date("day")), "part", col("key")[0], "click_count")
            .toDF(*self.live.keys, "counter_value")
        )
        previous_clock_us = self._clock_before(batch.batch_id)
        is_expired = self._is_old(batch.clock_us)
        is_newly_expired = self._expiring(previous_clock_us, batch.clock_us)
        archive_updates = changes.filter(is_expired)
        live_updates = changes.filter(~is_expired)
        if batch.batch_id == 0 or is_newly_expired is None:
            run_concurrently(
                self.spark,
                lambda: self.archive.upsert(archive_updates, batch.batch_id),
                lambda: self.live.upsert(live_updates, batch.batch_id),
            )
        else:
            self.archive.upsert(
                self.live.overlay(archive_updates, batch.batch_id, is_newly_expired),
                batch.batch_id,
            )
            newly_archived = self.archive.changes(batch.batch_id).filter(
                is_newly_expired
            )
            self.live.upsert(
                live_updates.unionByName(newly_archived),
                batch.batch_id,
                remove=is_expired,
            )
        self._previous = batch

    def _last_old_day(self, clock_us: int | None) -> int | None:
        return None if clock_us is None else clock_us // _DAY_US - self._keep_days

    def _is_old(self, clock_us: int | None) -> Column:
        return coalesce(col("day_no") <= lit(self._last_old_day(clock_us)), lit(False))

    def _expiring(
        self, previous_clock_us: int | None, clock_us: int | None
    ) -> Column | None:
        """Return a Parquet pushdown predicate for the days that expire between two times, or None if no day does."""
        day = col("day_no")
        prev_cutoff = self._last_old_day(previous_clock_us)
        cutoff = self._last_old_day(clock_us)
        if cutoff is None or cutoff == prev_cutoff:
            return None
        if prev_cutoff is None:
            return day <= cutoff
        # A range predicate cannot skip a file that also contains a future-dated click, but an equality predicate can.
        return (
            day == cutoff
            if cutoff == prev_cutoff + 1
            else day.between(prev_cutoff + 1, cutoff)
        )

    def _clock_before(self, batch_id: int) -> int | None:
        if self._previous and self._previous.batch_id == batch_id - 1:
            return self._previous.clock_us
        overall_row = (
            self.journal.read_batch(batch_id - 1).filter(is_part(OVERALL)).first()
            if batch_id
            else None
        )
        return overall_row and overall_row.raised_us

    def contents(self) -> DataFrame:
        """Return every stored counter and banned user, with its ``store`` and ``tier``."""
        banned = self.blacklist.read().select(
            lit("blacklist").alias("store"), col("user_id").alias("entry_key")
        )
        live = (
            self.live.read()
            .unionByName(banned, allowMissingColumns=True)
            .withColumn("tier", lit("live"))
        )
        return live.unionByName(
            self.archive.read().withColumn("tier", lit("archive"))
        ).drop("day_no")


def _is_event(event: str) -> Column:
    return col("event").eqNullSafe(event)
