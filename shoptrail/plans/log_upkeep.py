"""Jobs that validate and compact the raw logs. Rerunning a job overwrites its output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shoptrail.analytics import quality
from shoptrail.sinks.parquet import repartition_for_write, replace_table
from shoptrail.sources.ad_lines import rejected_lines
from shoptrail.sources.tables import Tables
from shoptrail.workspace import freeing_scratch, materialize, run_concurrently


@freeing_scratch()
def validate_actions(tables: Tables, output: str) -> DataFrame:
    """Split the log into ``<output>/valid``, partitioned by date, and ``<output>/quarantine``, with a ``verdict``.

    Validation runs once and is materialized for both outputs. Returns the number of rows written per
    ``action_date`` and ``verdict``.
    """
    validated = materialize(
        quality.with_verdict(tables.actions, tables.users, tables.cities)
    )
    is_valid = col("verdict") == quality.OK
    valid_by_date = repartition_for_write(
        validated.filter(is_valid).drop("verdict"), "action_date"
    )
    valid, quarantined = run_concurrently(
        tables.spark,
        lambda: replace_table(valid_by_date, f"{output}/valid", ["action_date"]),
        lambda: replace_table(validated.filter(~is_valid), f"{output}/quarantine"),
    )
    written = valid.withColumn("verdict", lit(quality.OK)).unionByName(quarantined)
    return written.groupBy("action_date", "verdict").agg(
        count("*").alias("action_count")
    )


def compact_actions(tables: Tables, output: str) -> DataFrame:
    """Write the deduplicated log to ``<output>/compacted``, partitioned by event day.

    Rows without a valid timestamp go to the null partition. Returns the retained and removed row counts per day.
    """
    deduped = quality.deduplicate_actions(tables.actions)
    return quality.summarise_compaction(
        tables.actions, replace_table(deduped, f"{output}/compacted", ["event_day"])
    )


def quarantine_ad_lines(tables: Tables, output: str) -> DataFrame:
    """Write archived ad lines that are not valid clicks to ``<output>/rejected_lines``, with rejection reasons."""
    return replace_table(rejected_lines(tables.ad_messages), f"{output}/rejected_lines")
