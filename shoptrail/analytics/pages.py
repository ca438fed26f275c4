"""Page navigation analytics: transitions, conversion rates, funnels and engagement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    size,
    when,
)

from shoptrail.analytics.sessions import get_timestamped_steps
from shoptrail.condition import Hop
from shoptrail.functions.actions import event_day, is_session_step
from shoptrail.functions.formats import format_hop_label, format_percent, safe_divide
from shoptrail.functions.times import HOUR_S, hour_prefix, period_index
from shoptrail.operators.graphs import absorption_probabilities
from shoptrail.operators.ordered import count_in_slices, with_neighbours
from shoptrail.operators.ranking import top_k
from shoptrail.operators.sequences import frequent_patterns, steps_reached
from shoptrail.sources.literals import literal_table
from shoptrail.workspace import materialize

HOP_SCHEMA = "hop_no bigint, page_id bigint, next_page_id bigint"


def aggregate_page_views(
    actions: DataFrame, by: Sequence[str] = (), sliced: bool = False
) -> DataFrame:
    """Return one row per session, time and page, with the row count as ``weight``. Nulls are kept.

    If ``sliced``, views are co-located by session and hour, and the hour is added as ``slice``; see `count_in_slices`.
    """
    if sliced:
        return count_in_slices(
            actions,
            [*by, "session_id"],
            ["action_time", "page_id"],
            hour_prefix("action_time"),
        )
    return actions.groupBy(*by, "session_id", "action_time", "page_id").agg(
        count("*").alias("weight")
    )


def with_adjacent_pages(
    views: DataFrame, before: int = 0, after: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Add the previous and next pages to the output of `aggregate_page_views`.

    Each session is ordered by the ``action_time`` string, with ties broken by ``page_id``.
    """
    hour = col("slice") if "slice" in views.columns else hour_prefix("action_time")
    return with_neighbours(
        views,
        [*by, "session_id"],
        ["action_time", "page_id"],
        hour,
        ["page_id"],
        before,
        after,
    )


def count_transitions(actions: DataFrame, per: Sequence[Column] = ()) -> DataFrame:
    """Return the ``view_count`` per page and ``next_page_id``, which is null for views with no next page."""
    return (
        with_adjacent_pages(aggregate_page_views(actions), after=1)
        .groupBy(*per, "page_id", col("next_1_page_id").alias("next_page_id"))
        .agg(F.sum("weight").alias("view_count"))
    )


def compute_hop_rates(
    transitions: DataFrame, hops: DataFrame, by: Sequence[str] = (), min_jumps: int = 1
) -> DataFrame:
    """Compute ``jump_count``, the source page's ``visit_count`` and ``jump_rate`` per ``by`` group and hop.

    Any ``by`` column also present in ``hops`` becomes a join key, so each of its values has its own hops.
    """
    converted_views = when(
        col("led_to") == col("next_page_id"), col("view_count")
    ).otherwise(0)
    return (
        transitions.withColumnRenamed("next_page_id", "led_to")
        .join(hops, [*[name for name in by if name in hops.columns], "page_id"])
        .groupBy(
            *by,
            format_hop_label("page_id", "next_page_id").alias("page_jump"),
            "hop_no",
        )
        .agg(
            F.sum(converted_views).alias("jump_count"),
            F.sum("view_count").alias("visit_count"),
        )
        .filter(col("jump_count") >= min_jumps)
        .withColumn("jump_rate", safe_divide("jump_count", "visit_count"))
    )


def compute_flow_conversion(actions: DataFrame, hops: Sequence[Hop]) -> DataFrame:
    """Compute the percentage of each hop's source-page visits that lead directly to its next page.

    Transitions are computed over all pages before filtering to the flow, so the path 1, 9, 2 has no
    transition from 1 to 2.
    """
    rates = compute_hop_rates(
        count_transitions(actions),
        literal_table(actions.sparkSession, hops, HOP_SCHEMA),
    )
    return rates.withColumn(
        "conversion_rate", format_percent(col("jump_rate"), leading_zero=False)
    ).drop("jump_rate")


def compute_daily_flow_conversion(actions: DataFrame, hops: Sequence[Hop]) -> DataFrame:
    """Compute each hop's conversion rate for every day its source page was visited, to show when a page broke.

    Only views with a session and a valid time are counted. A transition is attributed to the day of its first view.
    """
    transitions = count_transitions(
        get_timestamped_steps(actions), per=[event_day().alias("event_day")]
    )
    return compute_hop_rates(
        transitions,
        literal_table(actions.sparkSession, hops, HOP_SCHEMA),
        ["event_day"],
        min_jumps=0,
    )


def build_transition_matrix(actions: DataFrame) -> DataFrame:
    """Return every page transition with its session count and its share of the source page's visits."""
    visit_counts = actions.groupBy("page_id").agg(count("*").alias("visit_count"))
    return (
        with_adjacent_pages(
            aggregate_page_views(actions.filter(is_session_step())), after=1
        )
        .filter(col("next_1_page_id").isNotNull())
        .groupBy("page_id", col("next_1_page_id").alias("next_page_id"))
        .agg(
            F.sum("weight").alias("jump_count"),
            count_distinct("session_id").alias("session_count"),
        )
        .join(visit_counts, "page_id")
        .withColumn("jump_rate", safe_divide("jump_count", "visit_count"))
    )


def get_top_paths(actions: DataFrame, length: int = 4, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent paths of ``length`` consecutive pages, counting overlapping paths."""
    page_cols = ["page_id", *[f"next_{step}_page_id" for step in range(1, length)]]
    paths = (
        with_adjacent_pages(
            aggregate_page_views(actions.filter(is_session_step())), after=length - 1
        )
        .filter(col(page_cols[-1]).isNotNull())
        .groupBy(concat_ws(",", *page_cols).alias("page_path"))
        .agg(
            F.sum("weight").alias("path_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    return top_k(paths, k, [desc("path_count"), "page_path"])


def compute_page_engagement(actions: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and the exact mean and median dwell time per page.

    Views are first aggregated into a histogram of whole seconds, so the median does not require collecting
    all of a page's views.
    """
    views = (
        get_timestamped_steps(actions)
        .groupBy("session_id", "second", "page_id")
        .agg(count("*").alias("weight"))
    )
    hour = period_index(col("second"), HOUR_S)
    histogram = (
        with_neighbours(
            views,
            ["session_id"],
            ["second", "page_id"],
            hour,
            ["second"],
            before=1,
            after=1,
        )
        .groupBy("page_id", (col("next_1_second") - col("second")).alias("dwell"))
        .agg(
            F.sum("weight").alias("views"),
            count_if(col("previous_1_second").isNull()).alias("entries"),
        )
    )
    dwell = col("dwell")
    is_exit = col("dwell").isNull()
    non_exit_views = when(~is_exit, col("views"))
    page_window = Window.partitionBy("page_id")
    histogram = histogram.withColumn(
        "lead",
        2 * F.sum(non_exit_views).over(page_window.orderBy(dwell))
        - F.sum(non_exit_views).over(page_window),
    )
    lower_median = F.min(when(col("lead") >= 0, dwell))
    upper_median = F.min(when(col("lead") > 0, dwell))
    return histogram.groupBy("page_id").agg(
        F.sum("views").alias("view_count"),
        F.sum("entries").alias("entry_count"),
        F.sum(when(is_exit, col("views")).otherwise(0)).alias("exit_count"),
        F.sum(when(is_exit, col("entries")).otherwise(0)).alias("bounce_count"),
        safe_divide(
            F.sum(dwell.cast("double") * non_exit_views), F.sum(non_exit_views)
        ).alias("mean_dwell_s"),
        ((lower_median + upper_median) / 2).alias("median_dwell_s"),
    )


def compute_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count the sessions that reach each step of ``flow`` in order, allowing other pages between steps."""
    progress = steps_reached(_get_page_events(actions), flow, hour_prefix("time"))
    steps = range(1, len(flow) + 1)
    totals = progress.agg(
        array(*[count_if(col("reached") >= step) for step in steps]).alias("totals")
    )
    step_index = col("place")
    return totals.select(
        "totals", posexplode("totals").alias("place", "session_count")
    ).select(
        (step_index + 1).cast("long").alias("step_no"),
        lit(list(flow))[step_index].cast("long").alias("page_id"),
        "session_count",
        safe_divide("session_count", get("totals", step_index - 1)).alias("step_rate"),
        safe_divide("session_count", get("totals", 0)).alias("overall_rate"),
    )


def find_frequent_sequences(actions: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find sequences of two to four pages, gaps allowed, that occur in at least ``min_support`` of the sessions."""
    patterns = frequent_patterns(_get_page_events(actions), min_support)
    return patterns.filter(size("pattern") > 1).select(
        array_join(col("pattern").cast("array<string>"), ",").alias("page_sequence"),
        size("pattern").cast("long").alias("sequence_length"),
        col("sequence_count").alias("session_count"),
        "support",
    )


def _get_page_events(actions: DataFrame) -> DataFrame:
    steps = actions.filter(is_session_step())
    return steps.select("session_id", "action_time", "page_id").toDF(
        "sequence", "time", "item"
    )


def compute_payment_probabilities(actions: DataFrame) -> DataFrame:
    """Compute the probability that a visitor on each page eventually pays.

    Browsing is modelled as an absorbing Markov chain: each view leads to a payment, the next page or an exit.
    """
    steps = actions.filter(is_session_step()).withColumn(
        "pays", col("pay_category_ids").isNotNull()
    )
    views = aggregate_page_views(steps, ["pays"])
    order_cols = ["action_time", "page_id", "pays"]
    outcomes = materialize(
        with_neighbours(
            views,
            ["session_id"],
            order_cols,
            hour_prefix("action_time"),
            ["page_id"],
            after=1,
        )
        .groupBy(
            col("page_id").alias("node"), "pays", col("next_1_page_id").alias("target")
        )
        .agg(F.sum("weight").alias("views"))
    )
    payment_count = F.sum(when(col("pays"), col("views")).otherwise(0))
    pages = outcomes.groupBy("node").agg(
        F.sum("views").alias("view_count"),
        (payment_count / F.sum("views")).alias("direct"),
    )
    transitions = (
        outcomes.filter(~col("pays") & col("target").isNotNull())
        .join(pages, "node")
        .select(
            col("node").alias("source"),
            "target",
            safe_divide("views", "view_count").alias("share"),
        )
    )
    return pages.join(absorption_probabilities(pages, transitions), "node").select(
        col("node").alias("page_id"),
        "view_count",
        col("chance").alias("pay_probability"),
    )
