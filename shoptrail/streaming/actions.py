"""Streaming versions of the batch reports, updated incrementally from the action log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from shoptrail.analytics import categories, pages
from shoptrail.condition import Hop
from shoptrail.functions.actions import is_session_step
from shoptrail.functions.times import parse_date, hour_prefix
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import count_in_slices
from shoptrail.sinks.parquet import ReportTable
from shoptrail.sinks.stores import CounterStore
from shoptrail.sources.literals import literal_table
from shoptrail.streaming.job import StreamJob
from shoptrail.workspace import freeing_scratch, materialize


class LiveTopCategories(StreamJob):
    """Republishes the top ``k`` categories after each batch."""

    COLUMNS = ("click_category_id", "order_category_ids", "pay_category_ids")
    output_mode = "complete"

    def __init__(self, spark: SparkSession, store: str, k: int = 10):
        super().__init__(spark, store)
        self._k = k
        schema = f"category_id string, {categories.COUNTS_SCHEMA}, ranks bigint"
        self.ranking = ReportTable(spark, f"{store}/ranking", schema)

    def plan(self, actions: DataFrame) -> DataFrame:
        return categories.category_counts(actions)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self.ranking.replace(categories.top_categories(batch, self._k))


class LivePageConversion(StreamJob):
    """Republishes the conversion rates of ``hops`` after each batch, handling sessions that span batches.

    A late row can fall between two earlier ones and invalidate their transition. Each batch therefore counts
    the transitions of the affected sessions twice, with and without the new rows, and applies the delta.

    Page views are partitioned by day, and the state store tracks the days of each session. A batch reads only the days
    of its own rows, plus each affected session's previous and next active day.
    """

    COLUMNS = ("session_id", "action_time", "page_id")
    output_mode = "update"

    def __init__(self, spark: SparkSession, store: str, hops: Sequence[Hop]):
        super().__init__(spark, store)
        self._hops = literal_table(spark, hops, pages.HOP_SCHEMA)
        key_schema = "day string, session_id string, action_time string, page_id bigint"
        self._views = CounterStore(
            spark, f"{store}/views", key_schema, "weight bigint", period="day"
        )
        self._transitions = CounterStore(
            spark,
            f"{store}/transitions",
            "page_id bigint, next_page_id bigint",
            "view_count bigint",
        )
        self.rates = ReportTable(
            spark,
            f"{store}/rates",
            "page_jump string, jump_count bigint, visit_count bigint, jump_rate double",
        )

    def plan(self, actions: DataFrame) -> DataFrame:
        days = sort_array(collect_set(_day_text())).alias("day_texts")
        sessions = actions.filter(is_session_step()).groupBy("session_id").agg(days)
        # Skip single-day sessions: their day can be derived from their new views.
        multi_day_sessions = sessions.filter(size("day_texts") > 1)
        return actions.select(*self.COLUMNS).unionByName(
            multi_day_sessions, allowMissingColumns=True
        )

    @freeing_scratch()
    def publish(self, batch: DataFrame, batch_id: int) -> None:
        view_counts = materialize(
            pages.aggregate_page_views(batch, by=["day_texts"], sliced=True).drop(
                "slice"
            )
        )
        views = view_counts.filter(col("day_texts").isNull()).withColumn(
            "day_text", _day_text()
        )
        self._views.upsert(views.withColumn("day", _day_partition()), batch_id)
        self._transitions.upsert(self._corrections(view_counts, batch_id), batch_id)
        self.rates.replace(
            pages.compute_hop_rates(self._transitions.increments(), self._hops).drop(
                "hop_no"
            )
        )

    def _corrections(self, view_counts: DataFrame, batch_id: int) -> DataFrame:
        signed_views = (
            self._surroundings(view_counts, batch_id)
            .withColumn("sign", explode(lit([1, -1])))
            .unionByName(
                self._views.changes(batch_id).drop("day").withColumn("sign", lit(1))
            )
        )
        hour = hour_prefix("action_time")
        views = count_in_slices(
            signed_views,
            ["sign", "session_id"],
            ["action_time", "page_id"],
            hour,
            "weight",
        )
        return (
            pages.with_adjacent_pages(views, after=1, by=["sign"])
            .groupBy("page_id", col("next_1_page_id").alias("next_page_id"))
            .agg(F.sum(col("sign") * col("weight")).alias("view_count"))
        )

    def _surroundings(self, view_counts: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored views that could be adjacent to a new view.

        These are all of a session's views in the hours affected by the batch, plus only the first and last view
        of its other hours. This avoids re-sorting a weeks-long session on every batch. The weight of a boundary
        view is irrelevant: no new view falls between its duplicates, so their transitions cancel out.
        """
        if batch_id == 0:
            return self._views.increments(periods=[]).drop("day")
        observation = Observation()
        session_days = materialize(
            _adjacent_days(view_counts).observe(
                observation, collect_set(_day_partition()).alias("days")
            )
        )
        stored_views = self._views.increments(
            before=batch_id, periods=list(observation.get["days"])
        ).filter(is_session_step())
        candidates = lookup_join(
            stored_views.withColumn("day_text", _day_text()),
            session_days,
            ["session_id", "day_text"],
        )
        hour = hour_prefix("action_time")
        view = struct("action_time", "page_id")
        return (
            candidates.groupBy(
                "session_id", hour, when(array_contains("hours", hour), view)
            )
            .agg(
                array_distinct(array(F.min(view), F.max(view))).alias("ends"),
                F.sum("weight").alias("weight"),
            )
            .select("session_id", inline("ends"), "weight")
        )


def _day_text(time_col: Column | str = "action_time") -> Column:
    return substring(time_col, 1, len("yyyy-MM-dd"))


def _day_partition() -> Column:
    """Return the partition value for ``day_text``. Invalid dates share the ``undated`` partition."""
    return when(parse_date("day_text").isNotNull(), col("day_text")).otherwise(
        "undated"
    )


def _adjacent_days(view_counts: DataFrame) -> DataFrame:
    """Return each session and ``day_text`` that may contain a new view's neighbour, and its ``hours`` with new views."""
    sessions = (
        view_counts.filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            collect_set(hour_prefix("action_time")).alias("hours"),
            first("day_texts", True).alias("day_texts"),
        )
        .withColumn(
            "new_days", array_distinct(transform("hours", lambda hour: _day_text(hour)))
        )
        .withColumn("day_texts", coalesce("day_texts", "new_days"))
    )
    day_window = array(
        *[get("day_texts", col("place") + offset) for offset in (-1, 0, 1)]
    )
    hours = F.filter("hours", lambda hour: _day_text(hour) == col("day_text"))
    return (
        sessions.select("*", posexplode("day_texts").alias("place", "day_text"))
        .filter(arrays_overlap("new_days", day_window))
        .select("session_id", "day_text", hours.alias("hours"))
    )
