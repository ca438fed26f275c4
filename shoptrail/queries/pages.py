"""Page navigation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import pages
from shoptrail.condition import parse_flow_hops
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.settings import STANDARD_FLOW
from shoptrail.sources.tables import ParquetTables


def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of each observed page-to-page transition."""
    return pages.build_transition_matrix(ParquetTables(spark, data_dir).actions)


PAGE_TRANSITION_MATRIX_SQL = f"""
WITH {sql.TYPED_ACTIONS}, jumps AS (
    SELECT session_id, page_id, lead(page_id) OVER ({sql.SESSION_ORDER}) AS next_page_id FROM steps
)
SELECT page_id, next_page_id, count(*) AS jump_count, count(DISTINCT session_id) AS session_count, visit_count,
    jump_count / visit_count AS jump_rate
FROM jumps JOIN (SELECT page_id, count(*) AS visit_count FROM typed GROUP BY ALL) USING (page_id)
WHERE next_page_id IS NOT NULL GROUP BY page_id, next_page_id, visit_count"""


def page_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conversion rate of each transition in the standard page flow."""
    return pages.compute_daily_flow_conversion(
        ParquetTables(spark, data_dir).actions, parse_flow_hops(STANDARD_FLOW)
    )


PAGE_CONVERSION_DAILY_SQL = f"""
WITH {sql.TYPED_ACTIONS}, jumps AS (
    SELECT t, page_id, lead(page_id) OVER ({sql.SESSION_ORDER}) AS next_page FROM timed_steps
)
SELECT strftime(t, '%Y-%m-%d') AS event_day, page_id || '->' || (page_id + 1) AS page_jump, page_id AS hop_no,
    count(*) FILTER (next_page = page_id + 1) AS jump_count, count(*) AS visit_count,
    jump_count / visit_count AS jump_rate
FROM jumps WHERE page_id BETWEEN 1 AND 6 GROUP BY event_day, page_id"""


def page_flow_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each step of the standard page flow, allowing other pages between steps."""
    return pages.compute_funnel(ParquetTables(spark, data_dir).actions, STANDARD_FLOW)


PAGE_FLOW_FUNNEL_SQL = f"""
WITH RECURSIVE {sql.TYPED_ACTIONS}, reached AS (
    SELECT session_id, 1 AS step_no, min(action_time) AS since FROM steps WHERE page_id = 1 GROUP BY session_id
    UNION ALL
    SELECT session_id, step_no + 1, min(action_time) FROM reached JOIN steps USING (session_id)
    WHERE step_no < 7 AND page_id = step_no + 1 AND action_time > since GROUP BY session_id, step_no
), totals AS (
    SELECT step_no, step_no AS page_id, count(session_id) AS session_count
    FROM range(1, 8) flow(step_no) LEFT JOIN reached USING (step_no) GROUP BY step_no
)
SELECT *, session_count / nullif(lag(session_count) OVER (ORDER BY step_no), 0) AS step_rate,
    session_count / nullif(first(session_count) OVER (ORDER BY step_no), 0) AS overall_rate
FROM totals"""


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent paths of four consecutive pages."""
    return pages.get_top_paths(ParquetTables(spark, data_dir).actions)


TOP_PAGE_PATHS_SQL = f"""
WITH {sql.TYPED_ACTIONS}, paths AS (
    SELECT session_id, list(page_id) OVER ({sql.SESSION_ORDER} ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS path
    FROM steps
)
SELECT array_to_string(path, ',') AS page_path, count(*) AS path_count, count(DISTINCT session_id) AS session_count,
    row_number() OVER (ORDER BY path_count DESC, page_path) AS ranks
FROM paths WHERE len(path) = 4 GROUP BY page_path QUALIFY ranks <= 100"""


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry, exit and bounce counts and dwell time per page."""
    return pages.compute_page_engagement(ParquetTables(spark, data_dir).actions)


PAGE_ENGAGEMENT_SQL = f"""
WITH {sql.TYPED_ACTIONS}, stays AS (
    SELECT page_id, row_number() OVER w = 1 AS is_entry, epoch(lead(t) OVER w) - epoch(t) AS dwell
    FROM timed_steps WINDOW w AS ({sql.SESSION_ORDER})
)
SELECT page_id, count(*) AS view_count, count(*) FILTER (is_entry) AS entry_count,
    count(*) FILTER (dwell IS NULL) AS exit_count, count(*) FILTER (is_entry AND dwell IS NULL) AS bounce_count,
    avg(dwell) AS mean_dwell_s, median(dwell) AS median_dwell_s
FROM stays GROUP BY page_id"""


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequences of two to four pages that occur in at least 2% of sessions, allowing gaps."""
    return pages.find_frequent_sequences(ParquetTables(spark, data_dir).actions)


FREQUENT_PAGE_SEQUENCES_SQL = f"""
WITH RECURSIVE {sql.TYPED_ACTIONS}, total AS (
    SELECT count(DISTINCT session_id) AS sessions FROM steps
), held AS (
    SELECT session_id, page_id::VARCHAR AS page_sequence, 1::BIGINT AS sequence_length, min(action_time) AS since
    FROM steps GROUP BY session_id, page_id
    UNION ALL
    SELECT session_id, page_sequence || ',' || page_id AS longer, sequence_length + 1, min(action_time)
    FROM held JOIN steps USING (session_id) WHERE sequence_length < 4 AND action_time > since
    GROUP BY session_id, longer, sequence_length
    QUALIFY count(*) OVER (PARTITION BY longer) * 50 >= (SELECT sessions FROM total)
)
SELECT page_sequence, sequence_length, count(*) AS session_count, count(*) / (SELECT sessions FROM total) AS support
FROM held WHERE sequence_length > 1 GROUP BY page_sequence, sequence_length"""


def page_payment_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a visitor on each page eventually makes a payment."""
    return pages.compute_payment_probabilities(ParquetTables(spark, data_dir).actions)
