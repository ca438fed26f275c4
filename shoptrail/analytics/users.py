"""User analytics: sessionization, activity profiles, retention and rolling active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shoptrail.analytics.sessions import get_timestamped_actions
from shoptrail.functions.actions import KINDS, action_kind, is_category_click
from shoptrail.functions.formats import safe_divide
from shoptrail.functions.times import parse_date, format_timestamp
from shoptrail.operators.gaps import aggregate_event_spans, split_at_gaps
from shoptrail.operators.joins import skew_join
from shoptrail.workspace import materialize


def get_dated_actions(actions: DataFrame) -> DataFrame:
    """Return the actions with a valid ``action_date``, adding the parsed date as ``day``."""
    return actions.withColumn("day", parse_date("action_date")).filter(
        col("day").isNotNull()
    )


def sessionize_visits(actions: DataFrame, gap_s: int = 1_800) -> DataFrame:
    """Split each user's actions into visits at inactivity gaps longer than ``gap_s``, regardless of session id."""
    spans = materialize(
        aggregate_event_spans(
            get_timestamped_actions(actions),
            "user_id",
            "session_id",
            col("second"),
            gap_s,
        )
    )
    return (
        split_at_gaps(spans, "user_id", "session_id", gap_s)
        .groupBy("user_id", "run_no", "first", "last")
        .agg(
            F.sum("weight").alias("action_count"),
            count("session_id").alias("session_count"),
        )
        .select(
            "user_id",
            col("run_no").alias("visit_no"),
            format_timestamp(col("first")).alias("start_time"),
            format_timestamp(col("last")).alias("end_time"),
            "action_count",
            "session_count",
        )
    )


def build_activity_profiles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Build a profile for every registered user, active or not: recency, frequency, counts by kind and top category.

    The log is aggregated in one pass with three grouping sets (session, day, and kind with category), then
    rolled up per user.
    """
    facts = actions.select(
        "user_id",
        "session_id",
        parse_date("action_date").alias("day"),
        action_kind().alias("kind"),
        when(is_category_click(), col("click_category_id")).alias("category_id"),
    )
    grouping_sets = [
        ["user_id", "session_id"],
        ["user_id", "day"],
        ["user_id", "kind", "category_id"],
    ]
    category_sort_key = when(
        col("category_id").isNotNull(),
        struct((-col("count")).alias("order"), "category_id"),
    )
    activity = (
        facts.groupingSets(grouping_sets, *facts.columns)
        .count()
        .groupBy("user_id")
        .agg(
            count("session_id").alias("session_count"),
            count("day").alias("active_days"),
            F.max("day").cast("string").alias("last_day"),
            *[
                F.sum(when(col("kind") == kind, col("count"))).alias(f"{kind}_count")
                for kind in KINDS
            ],
            F.min(category_sort_key).category_id.alias("top_category_id"),
        )
    )
    count_cols = ["session_count", "active_days", *[f"{kind}_count" for kind in KINDS]]
    return (
        users.select("user_id").join(activity, "user_id", "left").fillna(0, count_cols)
    )


def compute_retention(actions: DataFrame) -> DataFrame:
    """Compute cohort retention: the count and share of users active on each day, grouped by first active day."""
    user_days = get_dated_actions(actions).select("user_id", "day").distinct()
    cohort_size = F.max("active_users").over(Window.partitionBy("first_day"))
    return (
        user_days.withColumn(
            "first_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "first_day", datediff("day", "first_day").cast("long").alias("day_offset")
        )
        .agg(count("*").alias("active_users"))
        .select(
            col("first_day").cast("string"),
            "day_offset",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", safe_divide("active_users", "cohort_size"))
    )


def count_rolling_active_users(
    actions: DataFrame, cities: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute exact distinct user counts per area for each active day and its trailing ``window_days``.

    Each user's active day is expanded forward for up to ``window_days``, stopping before their next active day.
    A user therefore appears once per covered day, and no second deduplication is needed.
    """
    user_days = (
        skew_join(get_dated_actions(actions), cities, "city_id")
        .select("area", "user_id", "day")
        .distinct()
    )
    days_until_next = datediff(
        lead("day").over(Window.partitionBy("area", "user_id").orderBy("day")), "day"
    )
    return (
        user_days.withColumn("covered", least(days_until_next, lit(window_days)))
        .withColumn("offset", explode(sequence(lit(0), col("covered") - 1)))
        .groupBy("area", date_add("day", col("offset")).alias("action_date"))
        .agg(
            count_if(col("offset") == 0).alias("daily_users"),
            count("*").alias("weekly_users"),
        )
        .filter(col("daily_users") > 0)
        .withColumn("action_date", col("action_date").cast("string"))
        .withColumn("stickiness", safe_divide("daily_users", "weekly_users"))
    )
