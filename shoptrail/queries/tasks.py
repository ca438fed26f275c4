"""Queries that run across all stored analysis tasks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import tasks
from shoptrail.plans.stored_tasks import run_stored_tasks
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.tables import ParquetTables, Tables
from shoptrail.workspace import job_folder


def _run_for_all_tasks(
    tables: Tables, analysis: Callable[..., DataFrame], *extra_dfs: DataFrame
) -> DataFrame:
    bound_analysis = partial(analysis, tables.actions, tables.users, *extra_dfs)
    return run_stored_tasks(
        tables.tasks, bound_analysis, job_folder(tables.spark, "tasks")
    )


def task_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity flag and cohort size of each stored task."""
    return _run_for_all_tasks(ParquetTables(spark, data_dir), tasks.cohort_sizes)


TASK_COHORT_SIZES_SQL = f"""
WITH {sql.TASK_ACTIONS}
SELECT task_id, usable, CASE WHEN usable THEN count(user_id) END AS action_count,
    CASE WHEN usable THEN count(DISTINCT session_id) END AS session_count,
    CASE WHEN usable THEN count(DISTINCT user_id) END AS user_count
FROM tasks LEFT JOIN task_actions USING (task_id) GROUP BY task_id, usable"""


def all_tasks_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the top 10 categories for each task's cohort."""
    return _run_for_all_tasks(ParquetTables(spark, data_dir), tasks.category_leaders)


ALL_TASKS_CATEGORY_TOP10_SQL = f"""
WITH {sql.TASK_ACTIONS}, {sql.CATEGORY_EVENTS.replace("user_visit_action", "task_actions")}
SELECT *, row_number() OVER (PARTITION BY task_id {sql.CATEGORY_RANK_ORDER}) AS ranks
FROM (SELECT task_id, {sql.CATEGORY_COUNTS} FROM category_events GROUP BY ALL) QUALIFY ranks <= 10"""


def all_tasks_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the page-to-page conversion rates for each task's target page flow."""
    return _run_for_all_tasks(ParquetTables(spark, data_dir), tasks.flow_conversions)


ALL_TASKS_PAGE_CONVERSION_SQL = f"""
WITH {sql.TASK_ACTIONS}, flows AS (
    SELECT task_id, string_split(c ->> 'targetPageFlow', ',') AS flow FROM bounds
), hops AS (
    SELECT task_id, flow[i] AS page, flow[i + 1] AS next_page, min(i) AS hop_no
    FROM (SELECT *, unnest(range(1, len(flow))) AS i FROM flows) GROUP BY ALL
), jumps AS (
    SELECT task_id, page_id::VARCHAR AS page,
        (lead(page_id) OVER (PARTITION BY task_id, session_id ORDER BY action_time, page_id))::VARCHAR AS next_page
    FROM task_actions WHERE session_id IS NOT NULL AND action_time IS NOT NULL
), visits AS (
    SELECT task_id, page_id::VARCHAR AS page, count(*) AS visit_count FROM task_actions GROUP BY ALL
)
SELECT task_id, page || '->' || next_page AS page_jump, hop_no, count(*) AS jump_count, visit_count,
    jump_count / visit_count AS jump_rate
FROM jumps JOIN hops USING (task_id, page, next_page) JOIN visits USING (task_id, page)
GROUP BY task_id, page_jump, hop_no, visit_count"""


def task_matching_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that match all of each task's filters, including list-valued filters."""
    tables = ParquetTables(spark, data_dir)
    return _run_for_all_tasks(tables, tasks.matching_sessions, tables.cities)


TASK_MATCHING_SESSIONS_SQL = f"""
WITH {sql.TASK_ACTIONS}, sessions AS (
    SELECT task_id, session_id, count(*) AS action_count,
        [list(DISTINCT professional), list(DISTINCT gender), list(DISTINCT city_name), list(DISTINCT search_keyword),
            list(DISTINCT click_category_id::VARCHAR)] AS seen
    FROM task_actions LEFT JOIN city_info USING (city_id) WHERE session_id IS NOT NULL GROUP BY task_id, session_id
), lists AS (
    SELECT task_id, [[value FOR value IN string_split(coalesce(c ->> name, ''), ',') IF value <> '']
        FOR name IN ['professionals', 'gender', 'city', 'keywords', 'categoryIds']] AS wanted
    FROM bounds
)
SELECT task_id, session_id, action_count FROM sessions JOIN lists USING (task_id)
WHERE list_bool_and([len(wanted[i]) = 0 OR list_has_any(wanted[i], seen[i]) FOR i IN [1, 2, 3, 4, 5]])"""
