"""Ad performance: totals, rankings, spikes and order attribution. ``clicks`` come from `sources.ad_lines`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    from_json,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_millis,
    to_json,
    transform,
    unix_millis,
    when,
    window,
)

from shoptrail.analytics.orders import get_timestamped_orders
from shoptrail.functions.actions import age_band
from shoptrail.functions.formats import to_ranking_entries, safe_divide
from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    period_index,
    period_start,
)
from shoptrail.operators.ordered import with_latest_event
from shoptrail.operators.ranking import top_k

AREA_TOTAL_KEY = ("day", "area", "ad_id")
CITY_TOTAL_KEY = ("day", "area", "city", "ad_id")
USER_COUNTER_KEY = ("user_id", "day", "ad_id")


def count_clicks(clicks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``click_count`` grouped by ``group_cols``. Supports batch and streaming input."""
    return clicks.groupBy(*group_cols).agg(F.count("*").alias("click_count"))


def get_top_ads(totals: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` ads by total ``click_count`` per day and area, as the array ``ranked``."""
    return _rank_ads(
        totals.groupBy(*AREA_TOTAL_KEY).agg(F.sum("click_count").alias("click_count")),
        k,
    )


def _rank_ads(ad_totals: DataFrame, k: int, *extra_aggs: Column) -> DataFrame:
    top_ads = top_k(ad_totals, k, [desc("click_count"), "ad_id"], ["day", "area"])
    ranked = sort_array(collect_list(struct("ranks", "ad_id", "click_count")))
    return top_ads.groupBy("day", "area").agg(ranked.alias("ranked"), *extra_aggs)


def get_ranking_candidates(rankings: DataFrame, changed_totals: DataFrame) -> DataFrame:
    """Union the top ads from previous ``rankings`` with the ads whose running totals have since ``changed``.

    Totals never decrease, so the new top ads are among these candidates, and each ad's highest count is its latest.
    """
    entries = rankings.withColumn(
        "entry", explode(from_json("top_ads", "array<map<string, long>>"))
    )
    previous_top = entries.select(
        "day", "area", explode("entry").alias("ad_id", "click_count")
    )
    return previous_top.withColumn("changed", lit(False)).unionByName(
        changed_totals.withColumn("changed", lit(True))
    )


def update_rankings(candidates: DataFrame, k: int = 3) -> DataFrame:
    """Rank the output of `get_ranking_candidates` per day and area.

    Returns the top ``k`` ads as the JSON string ``top_ads``, and whether any of them has ``changed``.
    """
    changed = bool_or("changed").alias("changed")
    ranked = _rank_ads(
        candidates.groupBy(*AREA_TOTAL_KEY).agg(
            F.max("click_count").alias("click_count"), changed
        ),
        k,
        changed,
    )
    return ranked.select(
        "day",
        "area",
        to_json(to_ranking_entries(col("ranked"))).alias("top_ads"),
        "changed",
    )


def build_daily_ranking_json(totals: DataFrame, k: int = 3) -> DataFrame:
    """Build one JSON object per day that maps each area to its ranking from `get_top_ads`."""
    areas = sort_array(collect_list(struct("area", "ranked")))
    ranking_map = map_from_entries(
        transform(
            areas, lambda entry: struct(entry.area, to_ranking_entries(entry.ranked))
        )
    )
    grouped_by_day = get_top_ads(totals, k).groupBy("day")
    return grouped_by_day.agg(
        F.count("*").alias("area_count"), to_json(ranking_map).alias("rankings")
    )


def count_clicks_by_sliding_window(
    clicks: DataFrame, duration: str = "60 minutes", slide: str = "10 minutes"
) -> DataFrame:
    """Count clicks per ad in epoch-aligned sliding windows. Supports batch and streaming input."""
    windowed = clicks.select("ad_id", window(timestamp_millis("ts"), duration, slide))
    with_window_start = windowed.withColumn(
        "period_start_ms", unix_millis("window.start")
    )
    return count_clicks(with_window_start, ["ad_id", "period_start_ms"])


def count_clicks_by_demographic(
    clicks: DataFrame, users: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Count clicks per ad by gender and age band, excluding banned users.

    Clicks are pre-aggregated by user and ad so that a high-volume user does not skew the joins.
    """
    demographics = users.select(
        col("user_id").cast("string"),
        lit(True).alias("registered"),
        "gender",
        age_band().alias("age_band"),
    )
    return (
        count_clicks(clicks, ["user_id", "ad_id"])
        .join(blacklist, "user_id", "left_anti")
        .join(demographics, "user_id", "left")
        .fillna(False, ["registered"])
        .groupBy("ad_id", "registered", "gender", "age_band")
        .agg(F.sum("click_count").alias("click_count"))
    )


def detect_click_spikes(
    clicks: DataFrame, min_clicks: int = 20, factor: int = 5
) -> DataFrame:
    """Find hours in which an ad's clicks exceed ``factor`` times its hourly mean over the previous 24 hours.

    ``top_user_share`` distinguishes spikes caused by a single user from those caused by many.
    """
    hourly_counts = (
        clicks.groupBy(
            "ad_id", period_start(col("ts"), HOUR_MS).alias("hour_start_ms"), "user_id"
        )
        .count()
        .groupBy("ad_id", "hour_start_ms")
        .agg(
            F.sum("count").alias("click_count"), F.max("count").alias("top_user_clicks")
        )
    )
    trailing_window = (
        Window.partitionBy("ad_id").orderBy("hour_start_ms").rangeBetween(-DAY_MS, -1)
    )
    click_count = col("click_count")
    return (
        hourly_counts.withColumn(
            "prior_clicks", coalesce(F.sum(click_count).over(trailing_window), lit(0))
        )
        .filter(
            (click_count >= min_clicks)
            & (click_count * 24 > col("prior_clicks") * factor)
        )
        .withColumn("top_user_share", safe_divide("top_user_clicks", click_count))
        .drop("top_user_clicks")
    )


def attribute_orders_to_last_click(
    clicks: DataFrame, actions: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Count each ad's clicks, orders and buyers, using last-click attribution within the lookback window.

    Ties between clicks in the same millisecond go to the lowest ad ID.
    """
    ts = (col("second") * SECOND_MS).alias("ts")
    orders = (
        get_timestamped_orders(actions)
        .groupBy(col("user_id").cast("string").alias("user_id"), ts)
        .count()
    )
    touchpoints = clicks.groupBy("user_id", "ts").agg(F.min("ad_id").alias("ad_id"))
    attributed_orders = (
        with_latest_event(
            orders, touchpoints, ["user_id"], "ts", period_index(col("ts"), HOUR_MS)
        )
        .filter(col("ts") - col("event.ts") <= lookback_ms)
        .groupBy(col("event.ad_id").alias("ad_id"))
        .agg(
            F.sum("count").alias("order_count"),
            count_distinct("user_id").alias("buyer_count"),
        )
    )
    return (
        count_clicks(clicks, ["ad_id"])
        .join(attributed_orders, "ad_id", "left")
        .fillna(0)
    )


def join_clicks_to_orders(
    clicks: DataFrame,
    actions: DataFrame,
    salts: int | Mapping[str, int],
    max_lag_ms: int = HOUR_MS,
) -> DataFrame:
    """Join each click to the same user's orders in the following ``max_lag_ms``. Supports batch and streaming input.

    Time is bucketed into intervals of that length, and each order joins to its own bucket and the previous one, so it
    is compared only with nearby clicks. A micro-batch falls within one bucket, so a user's clicks are also salted
    across ``salts`` keys, and the much rarer orders are replicated to each key. If ``salts`` is a mapping, it gives
    the number of salts for each high-volume user, and all other users get one.
    """
    if isinstance(salts, Mapping):
        users_by_salts = {
            count: [user for user in salts if salts[user] == count]
            for count in sorted({*salts.values()})
        }
        num_salts = coalesce(
            *[
                when(col("user").isin(users), count)
                for count, users in users_by_salts.items()
            ],
            lit(1),
        )
    else:
        num_salts = lit(salts)
    order_time_ms = col("second") * SECOND_MS
    time_bucket = period_index(order_time_ms, max_lag_ms)
    orders = get_timestamped_orders(actions).select(
        "user_id",
        "session_id",
        "action_time",
        "second",
        col("user_id").cast("string").alias("user"),
        explode(array(time_bucket - 1, time_bucket)).alias("period"),
    )
    return (
        clicks.select("msg_id", "ad_id", "ts", col("user_id").alias("user"))
        .withColumn("period", period_index(col("ts"), max_lag_ms))
        .withColumn("salt", pmod(F.hash("msg_id", "ts"), num_salts))
        .join(
            orders.withColumn("salt", explode(sequence(lit(0), num_salts - 1))),
            ["user", "period", "salt"],
        )
        .withColumn("lag_ms", order_time_ms - col("ts"))
        .filter(col("lag_ms").between(0, max_lag_ms))
        .select("msg_id", "ad_id", "user_id", "session_id", "action_time", "lag_ms")
    )
