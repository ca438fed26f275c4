"""Category queries that are not covered by the task reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import categories
from shoptrail.plans.deliveries import DailyCategoryCounts, delivery_filters
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.settings import DELIVERY_CUTOFFS
from shoptrail.sources.tables import ParquetTables
from shoptrail.workspace import job_folder


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click, order and payment counts and conversion rates per category."""
    return categories.conversion_ratios(ParquetTables(spark, data_dir).actions)


CATEGORY_CONVERSION_SQL = f"""
WITH {sql.CATEGORY_EVENTS}
SELECT *, order_count / nullif(click_count, 0) AS order_rate, pay_count / nullif(order_count, 0) AS pay_rate,
    click_count / nullif(sum(click_count) OVER (), 0) AS click_share
FROM (SELECT {sql.CATEGORY_COUNTS} FROM category_events GROUP BY ALL)"""


def segment_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories for each gender, profession and age band."""
    tables = ParquetTables(spark, data_dir)
    return categories.segment_leaders(tables.actions, tables.users)


SEGMENT_CATEGORY_TOP10_SQL = f"""
WITH {sql.CATEGORY_EVENTS}, segments AS (
    SELECT user_id, unnest(['gender', 'professional', 'age_band']) AS dimension,
        unnest([gender, professional, CASE WHEN age >= 1 THEN (age // 10 * 10)::VARCHAR END]) AS segment
    FROM user_info
)
SELECT *, row_number() OVER (PARTITION BY dimension, segment {sql.CATEGORY_RANK_ORDER}) AS ranks
FROM (SELECT dimension, segment, {sql.CATEGORY_COUNTS} FROM category_events JOIN segments USING (user_id) GROUP BY ALL)
QUALIFY ranks <= 10"""


def category_daily_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per day with their previous-day ranks."""
    return categories.daily_rank_moves(ParquetTables(spark, data_dir).actions)


CATEGORY_DAILY_RANK_MOVES_SQL = f"""
WITH {sql.CATEGORY_EVENTS}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY d {sql.CATEGORY_RANK_ORDER}) AS ranks
    FROM (SELECT d, action_date, {sql.CATEGORY_COUNTS} FROM category_events WHERE d IS NOT NULL GROUP BY ALL)
)
SELECT today.* EXCLUDE (d), earlier.ranks AS previous_rank
FROM ranked today LEFT JOIN ranked earlier ON earlier.d = today.d - 1 AND earlier.category_id = today.category_id
WHERE today.ranks <= 10"""


def category_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge weekly batches of the action log into the stored daily category counts."""
    actions = ParquetTables(spark, data_dir).actions
    counts = DailyCategoryCounts(spark, job_folder(spark, "daily-categories"))
    for week, batch_filter in enumerate(delivery_filters(DELIVERY_CUTOFFS), start=1):
        counts.merge(f"week-{week}", actions.filter(batch_filter))
    return counts.read()


CATEGORY_COUNTS_INCREMENTAL_SQL = f"""
WITH {sql.CATEGORY_EVENTS}
SELECT strftime(t, '%Y-%m-%d') AS event_day, {sql.CATEGORY_COUNTS}
FROM category_events WHERE t IS NOT NULL GROUP BY ALL"""
