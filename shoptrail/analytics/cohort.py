"""Cohort selection: filter registered users' actions by a task's date and age bounds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from shoptrail.condition import Condition
from shoptrail.operators.joins import fits_broadcast, lookup_join, skew_join


def within_dates(condition: Condition) -> Column:
    """Check whether ``action_date``, compared as a string, is within any configured bounds."""
    return _in_range("action_date", condition.start_date, condition.end_date)


def within_ages(condition: Condition) -> Column:
    """Check whether ``age`` is within any configured bounds."""
    return _in_range("age", condition.start_age, condition.end_age)


def _in_range(
    column: str, lower_bound: str | int | None, upper_bound: str | int | None
) -> Column:
    predicate = lit(True)
    if lower_bound is not None:
        predicate &= col(column) >= lit(lower_bound)
    if upper_bound is not None:
        predicate &= col(column) <= lit(upper_bound)
    return predicate


def select_cohort(
    actions: DataFrame, users: DataFrame, condition: Condition
) -> DataFrame:
    """Return the cohort's actions unchanged. Unknown users are excluded even when no bounds are set.

    Bounds enter the plan as literals, never as SQL text, and are pushed down to the scans.
    """
    members = users.filter(within_ages(condition)).select("user_id")
    return skew_join(
        actions.filter(within_dates(condition)), members, "user_id", "left_semi"
    ).select(*actions.columns)


def count_cohort(
    actions: DataFrame,
    users: DataFrame,
    condition: Condition,
    count_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Return partial counts of the cohort's actions for the caller to sum.

    ``count_fn`` takes the actions and additional grouping keys. Raw actions are never shuffled: if there are too many
    users to broadcast, actions are pre-aggregated by user before the join.
    """
    actions_in_range = actions.filter(within_dates(condition))
    members = users.filter(within_ages(condition)).select("user_id")
    if fits_broadcast(members):
        return count_fn(
            actions_in_range.join(broadcast(members), "user_id", "left_semi"), []
        )
    return lookup_join(
        count_fn(actions_in_range, ["user_id"]), members, "user_id", "left_semi"
    )
