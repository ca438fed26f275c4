"""Queries for session, user and search analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import search, sessions, users
from shoptrail.plans.exports import export_session_sample
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.reports import cohort_actions
from shoptrail.sources.tables import ParquetTables
from shoptrail.workspace import job_folder

_KIND_COUNTS = """count(*) FILTER (kind = 'search') AS search_count, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user, time range, distinct page count and action counts by type."""
    return sessions.summarise_sessions(ParquetTables(spark, data_dir).actions)


SESSION_SUMMARY_SQL = f"""
WITH {sql.TYPED_ACTIONS}
SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
    (epoch(max(t)) - epoch(min(t)))::BIGINT AS duration_s, count(*) AS step_count,
    count(DISTINCT page_id) AS page_count, {_KIND_COUNTS}
FROM timed_steps GROUP BY session_id"""


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of session duration and step count for the standard cohort."""
    return sessions.compute_length_distribution(cohort_actions(spark, data_dir))


SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH {sql.TYPED_ACTIONS}, sessions AS (
    SELECT (epoch(max(t)) - epoch(min(t)))::BIGINT AS duration, count(*) AS steps
    FROM timed_steps WHERE {sql.IN_STANDARD_COHORT} GROUP BY session_id
), bands AS (
    SELECT *, lead(band_start) OVER (PARTITION BY measure ORDER BY band_start) AS band_end FROM (
        SELECT 'duration' AS measure, unnest([0, 10, 30, 60, 180, 600, 1800])::BIGINT AS band_start
        UNION ALL SELECT 'steps', unnest([1, 4, 7, 10, 30, 60]))
)
SELECT bands.measure, band_start, count(size) AS session_count,
    count(size) / (SELECT nullif(count(*), 0) FROM sessions) AS session_share
FROM bands LEFT JOIN (FROM sessions UNPIVOT (size FOR measure IN (duration, steps))) s
    ON s.measure = bands.measure AND size >= band_start AND size < coalesce(band_end, size + 1)
GROUP BY bands.measure, band_start"""


def session_sample_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic 10% sample of each hour's sessions with all their actions, and return the sessions."""
    return export_session_sample(
        ParquetTables(spark, data_dir), job_folder(spark, "session-sample")
    )


SESSION_SAMPLE_BY_HOUR_SQL = f"""
WITH {sql.TYPED_ACTIONS}, sessions AS (
    SELECT session_id, left(min(action_time), 13) AS start_hour, count(*) AS step_count,
        count(*) OVER (PARTITION BY start_hour) AS n
    FROM timed_steps GROUP BY session_id
)
SELECT session_id, start_hour, step_count, n / ((n + 9) // 10) AS weight FROM sessions
QUALIFY row_number() OVER (PARTITION BY start_hour ORDER BY sha256(session_id)) <= (n + 9) // 10"""


def user_visits_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions into visits using a 30-minute inactivity gap."""
    return users.sessionize_visits(ParquetTables(spark, data_dir).actions)


USER_VISITS_BY_GAP_SQL = f"""
WITH {sql.TYPED_ACTIONS}, pauses AS (
    SELECT *, epoch(t) - epoch(lag(t) OVER (PARTITION BY user_id ORDER BY t)) AS pause FROM typed WHERE t IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY t) AS visit_no
    FROM pauses
)
SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS action_count,
    count(DISTINCT session_id) AS session_count
FROM numbered GROUP BY user_id, visit_no"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an activity profile for each registered user."""
    tables = ParquetTables(spark, data_dir)
    return users.build_activity_profiles(tables.actions, tables.users)


USER_ACTIVITY_PROFILE_SQL = f"""
WITH {sql.TYPED_ACTIONS}, favourites AS (
    SELECT user_id, click_category_id AS top_category_id FROM typed WHERE kind = 'click'
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT user_id, count(DISTINCT session_id) AS session_count, count(DISTINCT d) AS active_days,
    strftime(max(d), '%Y-%m-%d') AS last_day, {_KIND_COUNTS}, top_category_id
FROM user_info LEFT JOIN typed USING (user_id) LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_category_id"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    return users.compute_retention(ParquetTables(spark, data_dir).actions)


USER_RETENTION_SQL = f"""
WITH {sql.TYPED_ACTIONS}, newcomers AS (
    SELECT user_id, min(d) AS since, count(*) OVER (PARTITION BY since) AS cohort_size
    FROM typed WHERE d IS NOT NULL GROUP BY user_id
)
SELECT strftime(since, '%Y-%m-%d') AS first_day, (d - since)::BIGINT AS day_offset, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM typed JOIN newcomers USING (user_id) WHERE d IS NOT NULL GROUP BY first_day, day_offset, cohort_size"""


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily and rolling 7-day active user counts for each area."""
    tables = ParquetTables(spark, data_dir)
    return users.count_rolling_active_users(tables.actions, tables.cities)


ACTIVE_USERS_ROLLING_SQL = f"""
WITH {sql.TYPED_ACTIONS}, active AS (
    SELECT DISTINCT area, action_date, d, user_id FROM typed JOIN city_info USING (city_id) WHERE d IS NOT NULL
)
SELECT days.area, days.action_date, count(*) FILTER (active.d = days.d) AS daily_users,
    count(DISTINCT user_id) AS weekly_users, daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT area, action_date, d FROM active) days
JOIN active ON active.area IS NOT DISTINCT FROM days.area AND active.d BETWEEN days.d - 6 AND days.d
GROUP BY days.area, days.action_date"""


def area_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 search keywords for each area."""
    tables = ParquetTables(spark, data_dir)
    return search.get_top_keywords(tables.actions, tables.cities)


AREA_TOP_KEYWORDS_SQL = f"""
WITH {sql.TYPED_ACTIONS}
SELECT area, keyword, count(*) AS search_count, count(DISTINCT user_id) AS user_count,
    row_number() OVER (PARTITION BY area ORDER BY search_count DESC, keyword) AS ranks
FROM typed JOIN city_info USING (city_id) WHERE keyword IS NOT NULL GROUP BY area, keyword QUALIFY ranks <= 10"""


def search_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute category clicks to the preceding search keyword in the same session."""
    return search.attribute_clicks_to_searches(ParquetTables(spark, data_dir).actions)


SEARCH_CLICK_ATTRIBUTION_SQL = f"""
WITH {sql.TYPED_ACTIONS}, searches AS (
    SELECT session_id, action_time, min(keyword) AS keyword FROM steps WHERE keyword IS NOT NULL GROUP BY ALL
)
SELECT s.keyword, click_category_id AS category_id, count(*) AS click_count,
    count(DISTINCT c.session_id) AS session_count
FROM steps c ASOF JOIN searches s ON c.session_id = s.session_id AND c.action_time > s.action_time
WHERE click_category_id <> -1 GROUP BY ALL"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and average number of concurrent sessions per hour."""
    return sessions.compute_hourly_concurrency(ParquetTables(spark, data_dir).actions)


CONCURRENT_SESSIONS_SQL = f"""
WITH {sql.TYPED_ACTIONS}, spans AS (
    SELECT epoch(min(t))::BIGINT AS first, epoch(max(t))::BIGINT AS last FROM timed_steps GROUP BY session_id
), stays AS (
    SELECT hour, greatest(first, hour) AS since, least(last + 1, hour + 3600) AS until
    FROM (SELECT DISTINCT epoch(date_trunc('hour', t))::BIGINT AS hour FROM timed_steps)
    JOIN spans ON first < hour + 3600 AND last >= hour
), peaks AS (
    SELECT hour, second, count(*) AS load FROM (SELECT hour, unnest(range(since, until)) AS second FROM stays)
    GROUP BY hour, second QUALIFY row_number() OVER (PARTITION BY hour ORDER BY load DESC, second) = 1
)
SELECT strftime(epoch_ms(hour * 1000), '%Y-%m-%d %H:%M:%S') AS hour_start, count(*) AS open_sessions,
    load AS peak_sessions, strftime(epoch_ms(second * 1000), '%Y-%m-%d %H:%M:%S') AS peak_time,
    sum(until - since) / 3600 AS mean_sessions
FROM stays JOIN peaks USING (hour) GROUP BY hour, load, second"""
