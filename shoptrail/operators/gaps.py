"""Sessionization: split each key's events into runs at inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shoptrail.functions.times import period_index


def aggregate_event_spans(
    events: DataFrame, key: str, member_col: str, event_time: Column, gap: int
) -> DataFrame:
    """Pre-aggregate events into spans. The result is worth materializing, as `split_at_gaps` reads its input twice."""
    event_spans = events.withColumns(
        {"first": event_time, "last": event_time, "weight": lit(1)}
    )
    return _aggregate_by_period(event_spans, key, member_col, gap).drop("period")


def _aggregate_by_period(
    spans: DataFrame, key: str, member_col: str, gap: int
) -> DataFrame:
    return spans.groupBy(
        key, period_index(col("first"), gap).alias("period"), member_col
    ).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("weight").alias("weight"),
    )


def split_at_gaps(spans: DataFrame, key: str, member_col: str, gap: int) -> DataFrame:
    """Merge the spans of each non-null ``key`` into runs that are more than ``gap`` apart.

    A span has ``first`` and ``last`` times (equal for a single event), a ``weight`` and a member in ``member_col``.
    Returns one row per key, ``run_no`` (1-based, in time order) and member, with the ``first`` and ``last``
    of the whole run and the member's total ``weight``. The output is itself valid input, which lets a
    streaming job extend earlier runs.

    Spans that start within the same period of length ``gap`` always belong to the same run, so the per-key
    window processes only one row per period, regardless of the key's event count.
    """
    period_spans = _aggregate_by_period(spans, key, member_col, gap)
    key_window = Window.partitionBy(key).orderBy("period")
    previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_run = coalesce(col("first") - previous_end > gap, lit(True))
    run_window = Window.partitionBy(key, "run_no")
    period_runs = (
        period_spans.groupBy(key, "period")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("starts_run", starts_run.cast("long"))
        .withColumn("run_no", F.sum("starts_run").over(key_window))
        .select(
            key,
            "period",
            "run_no",
            F.min("first").over(run_window).alias("first"),
            F.max("last").over(run_window).alias("last"),
        )
    )
    return (
        period_spans.drop("first", "last")
        .join(period_runs, [key, "period"])
        .groupBy(key, "run_no", "first", "last", member_col)
        .agg(F.sum("weight").alias("weight"))
    )
