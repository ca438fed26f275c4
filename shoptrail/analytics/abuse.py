"""Click abuse analysis on archived ad logs: limit violations, evasion and their impact on click totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from shoptrail.analytics.ads import USER_COUNTER_KEY, count_clicks
from shoptrail.functions.formats import safe_divide
from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    period_index,
    period_start,
)
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup_join, skew_join, with_membership
from shoptrail.operators.ordered import running_total
from shoptrail.operators.overlaps import build_overlap_edges
from shoptrail.workspace import materialize

# A user is banned on reaching this many clicks on one ad in one day.
BAN_THRESHOLD = 100
# Micro-batch interval of the streaming job. A ban takes effect in the next batch.
BATCH_INTERVAL_S = 5
CANDIDATE_THRESHOLDS = (10, 20, 50, 100, 200, 500)


def exclude_banned_users(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop clicks from blacklisted users, using an exact string match on ``user_id``."""
    return skew_join(clicks, blacklist, "user_id", "left_anti").select(*clicks.columns)


def simulate_bans(
    clicks: DataFrame,
    threshold: int = BAN_THRESHOLD,
    interval_s: int = BATCH_INTERVAL_S,
) -> DataFrame:
    """Simulate the streaming job's outcome for each user, batching by arrival time every ``interval_s`` seconds.

    There is no need to iterate over batches. All of a user's clicks are accepted until the ban, so the ban occurs
    in the first batch where any unfiltered running count reaches the threshold.
    """
    user_peaks = materialize(_get_user_peak_clicks(clicks))
    banned_users = materialize(
        user_peaks.filter(col("peak") >= threshold).select("user_id")
    )
    interval_ms = interval_s * SECOND_MS
    batch_end = period_start(unix_millis("received_at"), interval_ms) + interval_ms
    banned_user_clicks = skew_join(
        clicks, banned_users, "user_id", "left_semi"
    ).withColumn("batch_end", batch_end)
    batch_counts = materialize(
        count_clicks(banned_user_clicks, [*USER_COUNTER_KEY, "batch_end"])
    )
    click_count = col("click_count")
    arrival_hour = period_index(col("batch_end"), HOUR_MS)
    bans = (
        running_total(
            batch_counts,
            USER_COUNTER_KEY,
            ["batch_end"],
            arrival_hour,
            click_count,
            "reached",
        )
        .filter(col("reached") >= threshold)
        .groupBy("user_id")
        .agg(F.min("batch_end").alias("banned_from_ms"))
    )
    dropped_per_user = (
        lookup_join(batch_counts, bans, "user_id")
        .groupBy("user_id", "banned_from_ms")
        .agg(
            F.sum(when(col("batch_end") > col("banned_from_ms"), click_count)).alias(
                "dropped"
            )
        )
    )
    dropped_clicks = zeroifnull("dropped")
    return user_peaks.join(dropped_per_user, "user_id", "left").select(
        "user_id",
        "banned_from_ms",
        (col("clicks") - dropped_clicks).alias("admitted_clicks"),
        dropped_clicks.alias("dropped_clicks"),
    )


def _get_user_peak_clicks(clicks: DataFrame) -> DataFrame:
    """Return each user's total ``clicks`` and ``peak`` daily click count on a single ad."""
    daily_counts = count_clicks(clicks, USER_COUNTER_KEY)
    return daily_counts.groupBy("user_id").agg(
        F.max("click_count").alias("peak"), F.sum("click_count").alias("clicks")
    )


def sweep_thresholds(
    clicks: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the users each candidate threshold would ban, and compute their share of all clicks."""
    threshold_metrics = []
    for threshold in thresholds:
        is_banned = col("peak") >= threshold
        banned_user_clicks = coalesce(F.sum(when(is_banned, col("clicks"))), lit(0))
        threshold_metrics.append(
            struct(
                lit(threshold).cast("long").alias("threshold"),
                count_if(is_banned).alias("banned_users"),
                banned_user_clicks.alias("banned_user_clicks"),
                safe_divide(banned_user_clicks, F.sum("clicks")).alias("click_share"),
            )
        )
    return (
        _get_user_peak_clicks(clicks)
        .agg(array(*threshold_metrics).alias("outcomes"))
        .select(inline("outcomes"))
    )


def detect_rolling_24h_abuse(
    clicks: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find user-ad pairs that reach ``threshold`` clicks in any 24 hours, and flag those the daily limit catches.

    Each click emits +1 at its event time and -1 a day later. This turns the sliding-window count into a running
    total, which can be computed across many tasks even for a single user.
    """
    user_ad_key = ["user_id", "ad_id"]
    candidates = materialize(
        clicks.groupBy(*user_ad_key, period_index(col("ts"), DAY_MS))
        .count()
        .groupBy(*user_ad_key)
        .agg(
            F.sum("count").alias("clicks"),
            (F.max("count") >= threshold).alias("caught_daily"),
        )
        .filter(col("clicks") >= threshold)
    )
    deltas = array(
        struct(col("ts").alias("at"), lit(1).alias("change")),
        struct((col("ts") + DAY_MS).alias("at"), lit(-1).alias("change")),
    )
    timeline = (
        skew_join(clicks, candidates, user_ad_key)
        .select(*user_ad_key, "caught_daily", inline(deltas))
        .groupBy(*user_ad_key, "caught_daily", "at")
        .agg(F.sum("change").alias("change"))
    )
    return (
        running_total(
            timeline,
            user_ad_key,
            ["at"],
            period_index(col("at"), HOUR_MS),
            col("change"),
            "load",
        )
        .filter(col("load") >= threshold)
        .groupBy(*user_ad_key)
        .agg(
            F.max("load").alias("peak_clicks"),
            F.min("at").alias("first_reached_ms"),
            bool_or("caught_daily").alias("caught_daily"),
        )
    )


def count_net_clicks(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Split daily ad totals into abusive and net clicks.

    Unlike the streaming job, this also excludes clicks that blacklisted or over-limit users made before their ban.
    """
    daily_counts = materialize(count_clicks(clicks, USER_COUNTER_KEY))
    click_count = col("click_count")
    is_abusive = col("listed").isNotNull()
    abusers = (
        daily_counts.filter(click_count >= threshold)
        .select("user_id")
        .union(blacklist.select("user_id"))
        .distinct()
    )
    return (
        daily_counts.join(abusers.withColumn("listed", lit(True)), "user_id", "left")
        .groupBy("day", "ad_id")
        .agg(
            F.sum(click_count).alias("gross_clicks"),
            F.sum(when(is_abusive, click_count).otherwise(0)).alias("abusive_clicks"),
            F.sum(when(~is_abusive, click_count).otherwise(0)).alias("net_clicks"),
            count_if(~is_abusive).alias("net_users"),
        )
    )


def detect_fraud_rings(
    clicks: DataFrame, blacklist: DataFrame, min_slots: int = 3
) -> DataFrame:
    """Return fraud ring members with their ring's ID (its lowest user ID), size and number of banned members.

    A slot is an (ad, city, second) combination. Two users are linked when they share at least ``min_slots`` slots,
    and a ring is a connected component of the resulting graph.
    """
    slot = concat_ws(",", "ad_id", "city", period_index(col("ts"), SECOND_MS))
    user_slots = (
        clicks.filter(col("user_id") != "")
        .select("user_id", slot)
        .toDF("owner", "element")
        .distinct()
    )
    ring_members = connected_components(
        build_overlap_edges(user_slots, min_slots)
    ).toDF("user_id", "ring_id")
    ring_stats = (
        with_membership(ring_members, blacklist, "user_id", "banned")
        .groupBy("ring_id")
        .agg(count("*").alias("ring_size"), count_if("banned").alias("banned_members"))
    )
    return lookup_join(ring_members, ring_stats, "ring_id").select(
        "user_id", "ring_id", "ring_size", "banned_members"
    )
