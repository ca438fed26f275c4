"""Data quality: action log validation, deduplication and column profiling."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode, when

from shoptrail.functions.actions import ID_LIST_COLUMNS, event_day
from shoptrail.functions.lists import is_malformed_list
from shoptrail.functions.times import parse_date, parse_epoch_seconds
from shoptrail.operators.joins import estimate_partition_count, with_membership
from shoptrail.sources.literals import literal_table

OK = "ok"


def with_verdict(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule each action fails, or `OK`."""
    verdict = (
        when(col("session_id").isNull() | (col("session_id") == ""), "no_session")
        .when(parse_epoch_seconds("action_time").isNull(), "bad_time")
        .when(parse_date("action_date").isNull(), "bad_date")
        .when(
            reduce(Column.__or__, map(is_malformed_list, ID_LIST_COLUMNS)), "bad_list"
        )
        .when(~col("known_user"), "unknown_user")
        .when(~col("known_city"), "unknown_city")
        .otherwise(OK)
    )
    with_city_flag = with_membership(actions, cities, "city_id", "known_city")
    return with_membership(with_city_flag, users, "user_id", "known_user").select(
        *actions.columns, verdict.alias("verdict")
    )


def deduplicate_actions(actions: DataFrame) -> DataFrame:
    """Drop exact duplicate actions and add ``event_day``.

    The log is first range-partitioned by time into partitions of bounded size, so each Spark task holds only
    one time range and has few days to write.
    """
    range_cols = dict.fromkeys(["event_day", "action_time", *actions.columns])
    return (
        actions.withColumn("event_day", event_day())
        .repartitionByRange(estimate_partition_count(actions), *range_cols)
        .distinct()
    )


def summarise_compaction(actions: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Count the rows kept and removed per event day, and how many of the kept rows arrived late."""
    is_late = parse_date("action_date").isNotNull() & (
        col("action_date") > col("event_day")
    )
    before = actions.select(
        event_day().alias("event_day"),
        lit(False).alias("kept"),
        lit(False).alias("late"),
    )
    after = deduplicated.select(
        "event_day", lit(True).alias("kept"), is_late.alias("late")
    )
    return (
        before.unionByName(after)
        .groupBy("event_day")
        .agg(
            count_if("kept").alias("kept_rows"),
            (count_if(~col("kept")) - count_if("kept")).alias("removed_rows"),
            count_if("late").alias("late_rows"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and exact distinct count for every column of the given tables."""
    spark = next(iter(tables.values())).sparkSession
    columns = [
        (table_name, column)
        for table_name, table in tables.items()
        for column in table.columns
    ]

    def unpivot_table(table_name: str) -> DataFrame:
        values = array(
            *[col(column).cast("string") for column in tables[table_name].columns]
        )
        column_offset = columns.index((table_name, tables[table_name].columns[0]))
        exploded = tables[table_name].select(posexplode(values).alias("place", "value"))
        return exploded.select(
            (col("place") + column_offset).alias("column_no"), "value"
        )

    profiles = (
        reduce(DataFrame.unionByName, map(unpivot_table, tables))
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    indexed_columns = [(index, *column) for index, column in enumerate(columns)]
    column_lookup = literal_table(
        spark, indexed_columns, "column_no int, table_name string, column_name string"
    )
    return column_lookup.join(profiles, "column_no", "left").drop("column_no").fillna(0)
