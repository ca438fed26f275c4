"""Analyses for many stored tasks at once, each in a single pass over the log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    getbit,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from shoptrail.analytics.categories import category_counts, sum_counts, top_categories
from shoptrail.analytics.cohort import within_ages, within_dates
from shoptrail.analytics.pages import HOP_SCHEMA, compute_hop_rates
from shoptrail.condition import Condition
from shoptrail.functions.times import hour_prefix
from shoptrail.operators.joins import lookup_join, estimate_partition_count, skew_join
from shoptrail.operators.ordered import with_neighbours
from shoptrail.sources.literals import literal_table

# Maps each task id to its condition, or to None if the stored condition is invalid.
Tasks = Mapping[str, Condition | None]

_STEP = "struct<task_id string, page_id bigint, next_page_id bigint>"
_TASKS_PER_MASK = 63


def cohort_sizes(actions: DataFrame, users: DataFrame, tasks: Tasks) -> DataFrame:
    """Return each task's ``usable`` flag and, for valid tasks, the cohort's action, session and user counts."""
    action_counts = (
        actions.groupBy("user_id", "session_id", "action_date")
        .count()
        .join(users, "user_id")
    )
    sizes = (
        _explode_by_task(action_counts, tasks)
        .groupBy("task_id")
        .agg(
            F.sum("count").alias("action_count"),
            count_distinct("session_id").alias("session_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    task_validity = [
        (task_id, condition is not None) for task_id, condition in tasks.items()
    ]
    count_cols = [
        when(col("usable"), zeroifnull(name)).alias(name) for name in sizes.columns[1:]
    ]
    return (
        literal_table(
            actions.sparkSession, task_validity, "task_id string, usable boolean"
        )
        .join(sizes, "task_id", "left")
        .select("task_id", "usable", *count_cols)
    )


def category_leaders(
    actions: DataFrame, users: DataFrame, tasks: Tasks, k: int = 10
) -> DataFrame:
    """Return the top ``k`` categories for each task's cohort.

    Cohort membership depends only on date and age, so the log is pre-aggregated by both before exploding by task.
    """
    counts = category_counts(
        _with_user_attributes(actions, users), ["action_date", "age"]
    )
    return top_categories(
        sum_counts(_explode_by_task(counts, tasks), ["task_id"]), k, ["task_id"]
    )


def flow_conversions(actions: DataFrame, users: DataFrame, tasks: Tasks) -> DataFrame:
    """Compute single-hop conversion rates for each task's flow within its cohort.

    The log is sorted once for all tasks. Each task gets a column that holds the page id for rows in its
    cohort and is null otherwise, so its transitions skip rows outside the cohort.
    """
    flows = {
        task_id: condition
        for task_id, condition in _filter_valid_tasks(tasks).items()
        if condition.hops
    }
    hops = [
        (task_id, *hop)
        for task_id, condition in flows.items()
        for hop in condition.hops
    ]
    page_cols = {task_id: f"lane_{index}" for index, task_id in enumerate(flows)}
    order_cols = ["action_time", "page_id", *page_cols.values()]
    views = (
        _with_user_attributes(actions, users)
        .withColumns(
            {
                page_cols[task_id]: when(_in_cohort(flows[task_id]), col("page_id"))
                for task_id in flows
            }
        )
        .groupBy("session_id", *order_cols)
        .agg(count("*").alias("weight"))
    )
    if page_cols:
        views = with_neighbours(
            views,
            ["session_id"],
            order_cols,
            hour_prefix("action_time"),
            [*page_cols.values()],
            after=1,
        )
    steps = array(
        *[
            struct(lit(task_id), page_col, f"next_1_{page_col}").cast(_STEP)
            for task_id, page_col in page_cols.items()
        ]
    )
    transitions = (
        views.select(inline(steps.cast(f"array<{_STEP}>")), "weight")
        .groupBy("task_id", "page_id", "next_page_id")
        .agg(F.sum("weight").alias("view_count"))
    )
    hops_df = literal_table(actions.sparkSession, hops, f"task_id string, {HOP_SCHEMA}")
    return compute_hop_rates(transitions, hops_df, ["task_id"])


def matching_sessions(
    actions: DataFrame, users: DataFrame, cities: DataFrame, tasks: Tasks
) -> DataFrame:
    """Return each task's sessions in which every list filter of the condition matches at least one cohort row.

    Each filter produces a bitmask with one bit per task, so the log can be aggregated by session before it is
    joined to users and exploded by task.
    """
    valid_tasks = list(_filter_valid_tasks(tasks).items())
    batches = [
        dict(valid_tasks[start : start + _TASKS_PER_MASK])
        for start in range(0, len(valid_tasks) or 1, _TASKS_PER_MASK)
    ]
    return reduce(
        DataFrame.unionByName,
        [_match_tasks_by_bitmask(actions, users, cities, batch) for batch in batches],
    )


def _match_tasks_by_bitmask(
    actions: DataFrame, users: DataFrame, cities: DataFrame, tasks: Tasks
) -> DataFrame:
    def build_filter_mask(column: str, field: str) -> Column:
        value_lists = [getattr(condition, field) for condition in tasks.values()]
        return _build_bitmask(
            col(column).cast("string").isin(*values) if values else lit(True)
            for values in value_lists
        )

    action_filters = {
        "city_name": "cities",
        "search_keyword": "keywords",
        "click_category_id": "category_ids",
    }
    user_filters = {"professional": "professionals", "gender": "genders"}
    session_masks = (
        skew_join(
            actions.filter(col("session_id").isNotNull()), cities, "city_id", "left"
        )
        .groupBy(
            "session_id",
            "user_id",
            _build_bitmask(map(within_dates, tasks.values())).alias("dates"),
        )
        .agg(
            count("*").alias("rows"),
            *[
                bit_or(build_filter_mask(*spec)).alias(spec[1])
                for spec in action_filters.items()
            ],
        )
    )
    age_mask = _build_bitmask(map(within_ages, tasks.values())).alias("ages")
    user_masks = users.select(
        "user_id",
        age_mask,
        *[build_filter_mask(*spec).alias(spec[1]) for spec in user_filters.items()],
    )
    combined_mask = reduce(
        Column.bitwiseAND,
        map(bit_or, [*action_filters.values(), *user_filters.values()]),
    )
    return (
        lookup_join(session_masks, user_masks, "user_id")
        .repartition(estimate_partition_count(actions), "session_id")
        .select(
            "*", posexplode(lit([*tasks]).cast("array<string>")).alias("bit", "task_id")
        )
        .filter(getbit(col("dates").bitwiseAND(col("ages")), "bit") == 1)
        .groupBy("task_id", "bit", "session_id")
        .agg(F.sum("rows").alias("action_count"), combined_mask.alias("met"))
        .filter(getbit("met", "bit") == 1)
        .drop("bit", "met")
    )


def _build_bitmask(predicates: Iterable[Column]) -> Column:
    """Build a bitmask with one bit per predicate, set when the predicate is true."""
    bits = [
        when(predicate, 1 << bit).otherwise(0).cast("long")
        for bit, predicate in enumerate(predicates)
    ]
    return reduce(Column.bitwiseOR, bits, lit(0).cast("long"))


def _with_user_attributes(
    actions: DataFrame, users: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the actions of registered users, adding the user's ``age`` and any ``extra_cols``."""
    return skew_join(actions, users.select("user_id", "age", *extra_cols), "user_id")


def _explode_by_task(df: DataFrame, tasks: Tasks) -> DataFrame:
    """Explode each row into one row per ``task_id`` whose cohort includes its ``action_date`` and ``age``."""
    matching_task_ids = [
        when(_in_cohort(condition), lit(task_id))
        for task_id, condition in _filter_valid_tasks(tasks).items()
    ]
    exploded = df.withColumn(
        "task_id", explode(array(*matching_task_ids).cast("array<string>"))
    )
    return exploded.filter(col("task_id").isNotNull())


def _in_cohort(condition: Condition) -> Column:
    return within_dates(condition) & within_ages(condition)


def _filter_valid_tasks(tasks: Tasks) -> dict[str, Condition]:
    return {
        task_id: condition
        for task_id, condition in tasks.items()
        if condition is not None
    }
