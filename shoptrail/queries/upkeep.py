"""Queries that load, validate and compact the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics.quality import profile_columns
from shoptrail.plans import log_upkeep
from shoptrail.plans.warehouse import WAREHOUSE_TABLES, load_warehouse
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.tables import ParquetTables
from shoptrail.workspace import job_folder


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log and dimension tables into the ``shoptrail`` database and profile the loaded tables."""
    warehouse = load_warehouse(
        ParquetTables(spark, data_dir), "shoptrail", job_folder(spark, "warehouse")
    )
    return profile_columns({name: warehouse.table(name) for name in WAREHOUSE_TABLES})


WAREHOUSE_LOAD_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
        counts[3] AS distinct_count
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {name})
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))""" for name in WAREHOUSE_TABLES)


def action_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the action log into valid and quarantined rows, and count them by date and validation result."""
    return log_upkeep.validate_actions(
        ParquetTables(spark, data_dir), job_folder(spark, "validated-actions")
    )


ACTION_LOG_VALIDATION_SQL = f"""
WITH {sql.TYPED_ACTIONS}, judged AS (
    SELECT action_date, CASE
        WHEN coalesce(session_id, '') = '' THEN 'no_session'
        WHEN t IS NULL THEN 'bad_time'
        WHEN d IS NULL THEN 'bad_date'
        WHEN list_bool_or([NOT regexp_full_match(ids, '[0-9]+(,[0-9]+)*')
            FOR ids IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]]) THEN 'bad_list'
        WHEN user_id NOT IN (SELECT user_id FROM user_info) THEN 'unknown_user'
        WHEN city_id NOT IN (SELECT city_id FROM city_info) THEN 'unknown_city'
        ELSE 'ok' END AS verdict
    FROM typed
)
SELECT action_date, verdict, count(*) AS action_count FROM judged GROUP BY ALL"""


def action_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the action log, rewrite it by event date, and count the kept, removed and late rows."""
    return log_upkeep.compact_actions(
        ParquetTables(spark, data_dir), job_folder(spark, "compacted-actions")
    )


ACTION_LOG_COMPACTION_SQL = f"""
WITH {sql.TYPED_ACTIONS}
SELECT strftime(t, '%Y-%m-%d') AS event_day, count(*) AS kept_rows, sum(copies - 1)::BIGINT AS removed_rows,
    count(*) FILTER (d > t::DATE) AS late_rows
FROM (SELECT *, count(*) AS copies FROM typed GROUP BY ALL) GROUP BY event_day"""


def ad_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed ad log lines and return them with their rejection reasons."""
    return log_upkeep.quarantine_ad_lines(
        ParquetTables(spark, data_dir), job_folder(spark, "ad-rejects")
    )


AD_LOG_REJECTS_SQL = f"""
WITH {sql.AD_CLICKS}
SELECT msg_id, batch_no, line, CASE WHEN coalesce(line, '') = '' THEN 'empty' WHEN len(f) < 5 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(f[1], '[0-9]{{1,13}}') THEN 'bad_timestamp' ELSE 'no_ad' END AS reason
FROM fields ANTI JOIN clicks USING (msg_id)"""
