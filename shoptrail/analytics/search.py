"""Search analytics: top keywords and search-to-click attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, trim

from shoptrail.functions.actions import is_category_click, is_session_step, search_term
from shoptrail.functions.times import hour_prefix
from shoptrail.operators.joins import skew_join
from shoptrail.operators.ordered import with_latest_event
from shoptrail.operators.ranking import top_k


def get_searches(actions: DataFrame) -> DataFrame:
    """Return the actions with a non-blank search keyword, adding the normalised ``keyword``."""
    return actions.filter(trim("search_keyword") != "").withColumn(
        "keyword", search_term()
    )


def get_top_keywords(actions: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most searched keywords per area, with their distinct user counts."""
    counts = (
        skew_join(get_searches(actions), cities, "city_id")
        .groupBy("area", "keyword")
        .agg(
            count("*").alias("search_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    return top_k(counts, k, [desc("search_count"), "keyword"], ["area"])


def attribute_clicks_to_searches(actions: DataFrame) -> DataFrame:
    """Count clicks and sessions per keyword and category, attributing each click to its session's latest prior search.

    Ties between searches in the same second go to the lexicographically smallest keyword.
    """
    steps = actions.filter(is_session_step())
    searches = (
        get_searches(steps)
        .groupBy("session_id", "action_time")
        .agg(F.min("keyword").alias("keyword"))
    )
    clicks = (
        steps.filter(is_category_click())
        .groupBy("session_id", "action_time", "click_category_id")
        .count()
    )
    return (
        with_latest_event(
            clicks,
            searches,
            ["session_id"],
            "action_time",
            hour_prefix("action_time"),
            inclusive=False,
        )
        .filter(col("event").isNotNull())
        .groupBy(
            col("event.keyword").alias("keyword"),
            col("click_category_id").alias("category_id"),
        )
        .agg(
            F.sum("count").alias("click_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
