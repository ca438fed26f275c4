"""Running totals and rankings over the stream of ad messages."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from shoptrail.analytics import ads
from shoptrail.analytics.estimates import estimate_ad_reach
from shoptrail.functions.formats import compose_key
from shoptrail.functions.times import HOUR_MS, period_start
from shoptrail.sinks.parquet import ReportTable
from shoptrail.sinks.stores import BatchLog, CounterStore, LatestValueStore
from shoptrail.sources.ad_lines import CLICK_SCHEMA, parse_clicks
from shoptrail.sources.literals import literal_table
from shoptrail.sources.tables import Tables
from shoptrail.streaming.job import StreamJob, UpsertJob
from shoptrail.workspace import (
    freeing_scratch,
    coalesce_by_row_count,
    materialize,
    run_concurrently,
)

CITY_TOTAL_KEYS = "day string, area string, city string, ad_id string"
USER_COUNTER_KEYS = "day string, user_id string, ad_id string"
_WATERMARK_SCHEMA = "latest_ts bigint"


class DailyTotals(UpsertJob):
    """Counts clicks per day, area, city and ad."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store, CITY_TOTAL_KEYS)

    def plan(self, messages: DataFrame) -> DataFrame:
        return ads.count_clicks(parse_clicks(messages), ads.CITY_TOTAL_KEY)


class UserCounters(UpsertJob):
    """Counts clicks per user, day and ad."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store, USER_COUNTER_KEYS)

    def plan(self, messages: DataFrame) -> DataFrame:
        return ads.count_clicks(parse_clicks(messages), ads.USER_COUNTER_KEY)


class LastHourCounts(UpsertJob):
    """Counts clicks per ad in one-hour windows that slide every ten minutes."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store, "ad_id string, period_start_ms bigint")

    def plan(self, messages: DataFrame) -> DataFrame:
        return ads.count_clicks_by_sliding_window(parse_clicks(messages))


class DailyReach(UpsertJob):
    """Counts clicks and approximate distinct users per ad and day. State holds one sketch per key, not user IDs."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(
            spark,
            store,
            "day string, ad_id string",
            "click_count bigint, user_estimate bigint",
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return estimate_ad_reach(parse_clicks(messages))


class RunningRankings:
    """Maintains the top ads per day and area, upserted by key into ``latest`` and published as one snapshot per day."""

    def __init__(self, spark: SparkSession, store: str, k: int = 3):
        self._spark, self._k = spark, k
        self.latest = LatestValueStore(
            spark,
            f"{store}/latest_rankings",
            "day string, area string",
            "top_ads string",
        )
        self._snapshots = ReportTable(
            spark,
            f"{store}/rankings",
            "day string, area string, top_ads string",
            by="day",
        )

    @freeing_scratch()
    def advance(
        self, changed_totals: DataFrame, days: Collection[str], batch_id: int, size: int
    ) -> None:
        """Update the rankings for ``days`` from at most ``size`` changed totals. Other days are unaffected."""
        if not days:
            return
        previous_rankings = self.latest.versions(before=batch_id).filter(
            col("day").isin(*days)
        )
        candidates = coalesce_by_row_count(
            ads.get_ranking_candidates(previous_rankings, changed_totals), size
        )
        updated_rankings = materialize(ads.update_rankings(candidates, self._k))
        run_concurrently(
            self._spark,
            lambda: self.latest.upsert(updated_rankings.filter("changed"), batch_id),
            lambda: self._snapshots.replace(updated_rankings.drop("changed")),
        )

    def read(self) -> DataFrame:
        return self._snapshots.read()


class AreaRankings(UpsertJob):
    """Ranks the top ads per day and area. Spark cannot rank a streaming aggregate, so ranking runs per batch."""

    def __init__(self, spark: SparkSession, store: str, k: int = 3):
        super().__init__(spark, store, "day string, area string, ad_id string")
        self.rankings = RunningRankings(spark, store, k)

    def plan(self, messages: DataFrame) -> DataFrame:
        return ads.count_clicks(parse_clicks(messages), self.results.keys)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        metrics = [collect_set("day").alias("days"), count("*").alias("size")]
        super().publish(batch.observe(observation, *metrics), batch_id)
        self.rankings.advance(
            self.results.changes(batch_id), batch_id=batch_id, **observation.get
        )


class DumpedTotals(StreamJob):
    """Maintains daily totals keyed by ``day:area:city:ad``, seeded from the dump of a key-value store."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._counters = CounterStore(
            spark,
            f"{store}/counters",
            "counter_key string",
            "carried bigint, added bigint",
        )

    def take_over(self, dump: DataFrame) -> None:
        """Seed the counters with a previous run's totals. No-op if the store is already in use."""
        self._counters.seed(
            dump.withColumns(
                {"carried": col("counter_value"), "added": lit(0).cast("long")}
            )
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return parse_clicks(messages).select(
            compose_key(*ads.CITY_TOTAL_KEY).alias("counter_key")
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        increments = batch.groupBy("counter_key").agg(count("*").alias("added"))
        self._counters.upsert(
            increments.withColumn("carried", lit(None).cast("long")), batch_id
        )

    def totals(self) -> DataFrame:
        """Return every key with its value and whether the stream ``inserted``, ``updated`` or ``kept`` it."""
        seed_value = col("carried")
        delta = col("added")
        return self._counters.read().select(
            "counter_key",
            (zeroifnull(seed_value) + delta).alias("counter_value"),
            when(seed_value.isNull(), "inserted")
            .when(delta > 0, "updated")
            .otherwise("kept")
            .alias("outcome"),
        )


class AdAudience(StreamJob):
    """Counts clicks per ad by gender and age band. The user and ban tables are reloaded for every batch."""

    def __init__(self, spark: SparkSession, store: str, tables: Tables):
        super().__init__(spark, store)
        self._tables = tables
        key_schema = "ad_id string, registered boolean, gender string, age_band int"
        self.results = CounterStore(
            spark, f"{store}/results", key_schema, "click_count bigint"
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return parse_clicks(messages).select("user_id", "ad_id")

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self.results.upsert(
            ads.count_clicks_by_demographic(
                batch, self._tables.users, self._tables.banned_users
            ),
            batch_id,
        )


class FinalizedHourlyTotals(StreamJob):
    """Maintains hourly ad totals that are finalized once event time is ``grace_ms`` past the end of the hour.

    Spark's watermark would drop late clicks silently. This job tracks its own watermark, so that it can count them
    separately and write them to ``late_clicks``.
    """

    def __init__(self, spark: SparkSession, store: str, grace_ms: int = 2 * HOUR_MS):
        super().__init__(spark, store)
        self._grace_ms = grace_ms
        self._clock = BatchLog(spark, f"{store}/clock", _WATERMARK_SCHEMA)
        self.late_clicks = BatchLog(spark, f"{store}/late_clicks", CLICK_SCHEMA)
        self.results = CounterStore(
            spark,
            f"{store}/results",
            "ad_id string, hour_start_ms bigint",
            "on_time_clicks bigint, late_clicks bigint",
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return parse_clicks(messages).withColumn(
            "hour_start_ms", period_start(col("ts"), HOUR_MS)
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        max_event_ts = lit(
            self._clock.read_batch(batch_id - 1).first().latest_ts if batch_id else None
        ).cast("long")
        is_late = coalesce(
            col("hour_start_ms") + HOUR_MS + self._grace_ms <= max_event_ts, lit(False)
        )
        counts = batch.groupBy(*self.results.keys).agg(
            count_if(~is_late).alias("on_time_clicks"),
            count_if(is_late).alias("late_clicks"),
            F.max("ts").alias("latest_ts"),
        )

        def update_counts_and_watermark() -> None:
            observation = Observation()
            self.results.upsert(
                counts.observe(
                    observation, greatest(F.max("latest_ts"), max_event_ts).alias("ts")
                ),
                batch_id,
            )
            self._clock.append(
                literal_table(
                    self.spark, [(observation.get["ts"],)], _WATERMARK_SCHEMA
                ),
                batch_id,
            )

        run_concurrently(
            self.spark,
            update_counts_and_watermark,
            lambda: self.late_clicks.append(batch.filter(is_late), batch_id),
        )
