"""Approximate metrics from mergeable sketches, for queries where an exact result would shuffle the entire log."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
    xxhash64,
)

from shoptrail.analytics.search import get_searches
from shoptrail.analytics.sessions import compute_session_spans
from shoptrail.analytics.users import get_dated_actions
from shoptrail.functions.actions import is_category_click
from shoptrail.functions.times import SECOND_MS, format_date
from shoptrail.operators.joins import shuffle_partitions, spread

# Sketches with 2**14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14
_KEYWORD_BUCKETS = 16


def build_hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashing them first so that empty strings are not skipped."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)


def build_daily_visitor_sketches(actions: DataFrame) -> DataFrame:
    """Build a fixed-size summary per ``day`` with its action count and sketches of its users and sessions."""
    return (
        get_dated_actions(actions)
        .groupBy("day")
        .agg(
            count("*").alias("action_count"),
            build_hll_sketch("user_id").alias("users"),
            build_hll_sketch("session_id").alias("sessions"),
        )
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Count actions and estimate distinct users and sessions per day, week and month.

    Uses only the output of `build_daily_visitor_sketches`.
    """
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = [
        struct(lit(grain).alias("span"), start_date.cast("string").alias("first_day"))
        for grain, start_date in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("span", "first_day")
        .agg(
            F.sum("action_count").alias("action_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("session_estimate"),
        )
    )


def estimate_ad_reach(clicks: DataFrame) -> DataFrame:
    """Return exact click counts and estimated distinct users per day and ad. Supports batch and streaming input."""
    user_estimate = hll_sketch_estimate(build_hll_sketch("user_id"))
    return clicks.groupBy("day", "ad_id").agg(
        count("*").alias("click_count"), user_estimate.alias("user_estimate")
    )


def estimate_duration_quantiles(actions: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 session durations per start day, with a relative rank error of at most 1/accuracy."""
    probabilities = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    quantiles = percentile_approx("duration", list(probabilities.values()), accuracy)
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return (
        compute_session_spans(actions)
        .groupBy(format_date(col("start") * SECOND_MS).alias("start_day"))
        .agg(count("*").alias("session_count"), *quantile_cols)
    )


def find_frequent_keywords(actions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every keyword with at least ``min_share`` of all searches, and none with less than half that share.

    Keywords are hashed into a fixed number of buckets so that merging also runs in parallel. Each bucket has
    a fixed-size frequent-items sketch, which overestimates by less than a quarter of ``min_share``.
    """
    max_tracked = math.ceil(16 / min_share)
    max_reported = math.ceil(2 / min_share)
    sketches = (
        get_searches(actions)
        .groupBy(pmod(xxhash64("keyword"), lit(_KEYWORD_BUCKETS)).alias("group"))
        .agg(
            count("*").alias("searches"),
            call_function(
                "approx_top_k", col("keyword"), lit(max_reported), lit(max_tracked)
            ).alias("leaders"),
        )
    )
    return (
        sketches.agg(
            F.sum("searches").alias("search_total"),
            flatten(collect_list("leaders")).alias("leaders"),
        )
        .select(inline("leaders").alias("keyword", "search_estimate"), "search_total")
        .filter(col("search_estimate") >= 0.75 * min_share * col("search_total"))
    )


def estimate_category_overlap(actions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of clicked categories.

    The log is reduced to one Theta sketch per category, so the pairwise cost does not grow with the log size.
    The pair matrix is partitioned into square blocks, each of which is one equi-join key.
    """
    audiences = (
        actions.filter(is_category_click())
        .groupBy(col("click_category_id").alias("category"))
        .agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("audience"))
    )
    num_blocks = math.isqrt(shuffle_partitions(actions)) + 2
    block_id = pmod(F.hash("category"), lit(num_blocks))
    all_block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    left = audiences.select("*", block_id, all_block_ids).toDF(
        "category_a", "audience_a", "row", "column"
    )
    right = audiences.select("*", all_block_ids, block_id).toDF(
        "category_b", "audience_b", "row", "column"
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        spread(left, "row", "column")
        .join(right, ["row", "column"])
        .filter(col("category_a") < col("category_b"))
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_estimate"),
            intersection_size.alias("both_estimate"),
        )
        .withColumn("both_estimate", least("both_estimate", "either_estimate"))
    )
