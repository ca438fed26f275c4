"""Session analytics based on logged session ids: summaries, length distributions, sampling and concurrency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lead,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from shoptrail.functions.actions import KINDS, action_kind
from shoptrail.functions.formats import band_start, safe_divide
from shoptrail.functions.times import (
    HOUR_S,
    parse_epoch_seconds,
    period_start,
    format_timestamp,
)
from shoptrail.operators.ordered import running_total
from shoptrail.sources.literals import literal_table
from shoptrail.workspace import materialize

# Lower bound of each band: seconds for duration, row count for steps.
LENGTH_BANDS = {
    "duration": (0, 10, 30, 60, 180, 600, 1800),
    "steps": (1, 4, 7, 10, 30, 60),
}


def get_timestamped_actions(actions: DataFrame) -> DataFrame:
    """Return the actions with a valid time, adding it in epoch seconds as ``second``."""
    return actions.withColumn("second", parse_epoch_seconds("action_time")).filter(
        col("second").isNotNull()
    )


def get_timestamped_steps(actions: DataFrame) -> DataFrame:
    """Return the rows of `get_timestamped_actions` that have a session id."""
    return get_timestamped_actions(actions.filter(col("session_id").isNotNull()))


def compute_session_spans(actions: DataFrame) -> DataFrame:
    """Compute each session's ``start`` in epoch seconds, ``duration`` in seconds and number of ``steps``."""
    return (
        get_timestamped_steps(actions)
        .groupBy("session_id")
        .agg(
            F.min("second").alias("start"),
            (F.max("second") - F.min("second")).alias("duration"),
            count("*").alias("steps"),
        )
    )


def summarise_sessions(actions: DataFrame) -> DataFrame:
    """Return one row per session with its minimum user id, time span, and counts of steps, pages and actions by kind."""
    start, end = F.min("second"), F.max("second")
    return (
        get_timestamped_steps(actions)
        .withColumn("kind", action_kind())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            format_timestamp(start).alias("start_time"),
            format_timestamp(end).alias("end_time"),
            (end - start).alias("duration_s"),
            count("*").alias("step_count"),
            count_distinct("page_id").alias("page_count"),
            *[count_if(col("kind") == kind).alias(f"{kind}_count") for kind in KINDS],
        )
    )


def compute_length_distribution(
    actions: DataFrame, bands: Mapping[str, Sequence[int]] = LENGTH_BANDS
) -> DataFrame:
    """Compute the count and share of sessions in each duration and step-count band, including empty bands."""

    def assign_band(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            band_start(col(measure), bands[measure]).alias("band_start"),
        )

    sessions = compute_session_spans(actions).select(
        inline(array(*map(assign_band, bands))), lit(1).alias("sessions")
    )
    all_bands = literal_table(
        actions.sparkSession,
        [(measure, start, 0) for measure, starts in bands.items() for start in starts],
        "measure string, band_start bigint, sessions int",
    )
    total_sessions = F.sum("session_count").over(Window.partitionBy("measure"))
    return (
        sessions.unionByName(all_bands)
        .groupBy("measure", "band_start")
        .agg(F.sum("sessions").alias("session_count"))
        .withColumn("session_share", safe_divide("session_count", total_sessions))
    )


def sample_by_hour(actions: DataFrame, downsample_factor: int = 10) -> DataFrame:
    """Sample one in ``downsample_factor`` sessions per start hour, rounded up, with a sampling ``weight``.

    Each hour's sessions with the smallest SHA-256 digests are selected, so the sample is deterministic.
    Digests are bucketed by their first byte and bucket counts determine which buckets are needed, so
    sorting happens within individual buckets rather than across a whole hour.
    """
    sessions = materialize(compute_session_spans(actions)).select(
        "session_id",
        "steps",
        period_start(col("start"), HOUR_S).alias("hour"),
        sha2("session_id", 256).alias("digest"),
    )
    sessions = sessions.withColumn("bucket", substring("digest", 1, 2))
    hour_window = Window.partitionBy("hour")
    buckets = (
        sessions.groupBy("hour", "bucket")
        .count()
        .withColumn(
            "earlier", F.sum("count").over(hour_window.orderBy("bucket")) - col("count")
        )
        .withColumn("in_hour", F.sum("count").over(hour_window))
        .withColumn("quota", ceil(col("in_hour") / downsample_factor))
        .filter(col("earlier") < col("quota"))
    )
    rank_in_hour = col("earlier") + row_number().over(
        Window.partitionBy("hour", "bucket").orderBy("digest")
    )
    return (
        sessions.join(buckets, ["hour", "bucket"])
        .withColumn("place", rank_in_hour)
        .filter(col("place") <= col("quota"))
        .select(
            "session_id",
            format_timestamp(col("hour"))
            .substr(1, len("yyyy-MM-dd HH"))
            .alias("start_hour"),
            col("steps").alias("step_count"),
            safe_divide("in_hour", "quota").alias("weight"),
        )
    )


def compute_hourly_concurrency(actions: DataFrame) -> DataFrame:
    """Compute the open session count and the peak and mean concurrency for each hour with an action.

    Each session contributes +1 at its first second and -1 after its last. These deltas are aggregated per
    second before sorting, so an hour has at most 3,600 rows regardless of its session count.
    """
    second = col("second")
    concurrency = col("load")
    hour = period_start(second, HOUR_S)
    sessions = (
        get_timestamped_steps(actions)
        .groupBy("session_id")
        .agg(
            F.min(second).alias("start"),
            (F.max(second) + 1).alias("end"),
            collect_set(hour).alias("hours"),
        )
    )

    def make_delta(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("second"), lit(delta).alias("change"))

    active_hours = transform("hours", lambda start: make_delta(start, 0))
    deltas = (
        sessions.select(
            inline(
                concat(
                    array(make_delta(col("start"), 1), make_delta(col("end"), -1)),
                    active_hours,
                )
            )
        )
        .groupBy("second")
        .agg(
            F.sum("change").alias("net"),
            count_if(col("change") == 1).alias("starts"),
            bool_or(col("change") == 0).alias("is_active"),
        )
    )
    interval_end = coalesce(
        lead(second).over(Window.partitionBy("hour").orderBy(second)),
        col("hour") + HOUR_S,
    )
    return (
        running_total(deltas, [], ["second"], hour, col("net"), "load")
        .withColumn("hour", hour)
        .withColumn("lasts", interval_end - second)
        .groupBy("hour")
        .agg(
            bool_or("is_active").alias("is_active"),
            format_timestamp(col("hour")).alias("hour_start"),
            F.sum(
                when(second == col("hour"), concurrency).otherwise(col("starts"))
            ).alias("open_sessions"),
            F.max(concurrency).alias("peak_sessions"),
            format_timestamp(min_by(second, struct(-concurrency, second))).alias(
                "peak_time"
            ),
            (F.sum(concurrency * col("lasts")) / HOUR_S).alias("mean_sessions"),
        )
        .filter("is_active")
        .drop("hour", "is_active")
    )
