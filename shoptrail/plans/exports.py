"""Jobs that export samples and summaries of the logs for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.analytics import ads, counter_dumps, estimates, sessions
from shoptrail.operators.joins import skew_join
from shoptrail.sinks.parquet import (
    ReportTable,
    read_or_empty,
    overwrite_partitions,
    replace_table,
)
from shoptrail.sources.tables import Tables
from shoptrail.workspace import run_concurrently


def export_session_sample(tables: Tables, output: str, one_in: int = 10) -> DataFrame:
    """Write sessions sampled by hour to ``<output>/sessions`` and all their actions to ``<output>/actions``."""
    actions = tables.actions
    sample = replace_table(
        sessions.sample_by_hour(actions, one_in), f"{output}/sessions"
    )
    sampled_actions = skew_join(
        actions, sample.select("session_id"), "session_id", "left_semi"
    )
    replace_table(sampled_actions.select(*actions.columns), f"{output}/actions")
    return sample


def update_visitor_sketches(tables: Tables, output: str) -> DataFrame:
    """Store a sketch per day in the log, then estimate daily, weekly and monthly visitors from all stored sketches.

    Sketches are retained for days no longer in the log, so whole days can safely be dropped from it.
    """
    sketches = estimates.build_daily_visitor_sketches(tables.actions)
    overwrite_partitions(sketches, output, ["day"])
    return estimates.estimate_visitors(
        read_or_empty(tables.spark, output, sketches.schema)
    )


def rebuild_daily_rankings(tables: Tables, output: str) -> DataFrame:
    """Publish each day's top ads per area from the city counter dump, overwriting only the days it contains.

    Keys that cannot be parsed are quarantined in ``<output>/malformed_keys``.
    """
    city_counters = tables.city_counters
    documents = ads.build_daily_ranking_json(
        counter_dumps.parse_city_totals(city_counters)
    )
    rankings = ReportTable(
        tables.spark, f"{output}/rankings", documents.schema, by="day"
    )
    run_concurrently(
        tables.spark,
        lambda: rankings.replace(documents),
        lambda: replace_table(
            counter_dumps.find_malformed_city_counters(city_counters),
            f"{output}/malformed_keys",
        ),
    )
    return rankings.read()
