"""Batch queries over the archived ad log and the counter dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import abuse, ad_feed, ads, counter_dumps
from shoptrail.plans.exports import rebuild_daily_rankings
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.ad_lines import CLICK_COLUMNS
from shoptrail.sources.tables import ParquetTables
from shoptrail.workspace import job_folder


def blacklist_filtered_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived clicks, excluding users on the stored blacklist."""
    tables = ParquetTables(spark, data_dir)
    return abuse.exclude_banned_users(tables.ad_clicks, tables.banned_users).select(
        *CLICK_COLUMNS
    )


BLACKLIST_FILTERED_CLICKS_SQL = f"""
WITH {sql.AD_CLICKS}
SELECT msg_id, ts, day, area, city, user_id, ad_id FROM clicks ANTI JOIN banned_user USING (user_id)"""


def ad_blacklist_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the streaming job's bans and dropped click counts with 5-second micro-batches."""
    return abuse.simulate_bans(ParquetTables(spark, data_dir).ad_clicks)


AD_BLACKLIST_BACKFILL_SQL = f"""
WITH {sql.AD_CLICKS}, arrivals AS (
    SELECT *, epoch_ms(time_bucket(INTERVAL 5 SECOND, received_at)) + 5000 AS batch_end FROM clicks
), bans AS (
    SELECT user_id, min(batch_end) AS banned_from_ms FROM (
        SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY user_id, day, ad_id ORDER BY batch_end) = 100
    ) GROUP BY user_id
)
SELECT user_id, banned_from_ms, count(*) - count(*) FILTER (batch_end > banned_from_ms) AS admitted_clicks,
    count(*) FILTER (batch_end > banned_from_ms) AS dropped_clicks
FROM arrivals LEFT JOIN bans USING (user_id) GROUP BY user_id, banned_from_ms"""


def blacklist_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and clicks affected by each candidate ban threshold."""
    return abuse.sweep_thresholds(ParquetTables(spark, data_dir).ad_clicks)


BLACKLIST_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.AD_CLICKS}, users AS (
    SELECT max(n) AS peak, sum(n) AS total
    FROM (SELECT user_id, count(*) AS n FROM clicks GROUP BY user_id, day, ad_id) GROUP BY user_id
)
SELECT threshold, count(peak) AS banned_users, coalesce(sum(total), 0)::BIGINT AS banned_user_clicks,
    banned_user_clicks / (SELECT nullif(count(*), 0) FROM clicks) AS click_share
FROM (SELECT unnest([10, 20, 50, 100, 200, 500])::BIGINT AS threshold) LEFT JOIN users ON peak >= threshold
GROUP BY threshold"""


def ad_abuse_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 100 clicks on one ad in a rolling 24-hour window."""
    return abuse.detect_rolling_24h_abuse(ParquetTables(spark, data_dir).ad_clicks)


AD_ABUSE_ROLLING_DAY_SQL = f"""
WITH {sql.AD_CLICKS}, loads AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, ad_id ORDER BY ts RANGE 86399999 PRECEDING) AS rolling,
        count(*) OVER (PARTITION BY user_id, ad_id, day) AS daily
    FROM clicks
)
SELECT user_id, ad_id, max(rolling) AS peak_clicks, min(ts) FILTER (rolling >= 100) AS first_reached_ms,
    max(daily) >= 100 AS caught_daily
FROM loads GROUP BY user_id, ad_id HAVING peak_clicks >= 100"""


def ad_counts_without_abusers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ad totals net of all clicks from abusive users."""
    tables = ParquetTables(spark, data_dir)
    return abuse.count_net_clicks(tables.ad_clicks, tables.banned_users)


AD_COUNTS_WITHOUT_ABUSERS_SQL = f"""
WITH {sql.SCREENED_CLICKS}
SELECT day, ad_id, count(*) AS gross_clicks, count(*) FILTER (abusive) AS abusive_clicks,
    count(*) FILTER (NOT abusive) AS net_clicks, count(DISTINCT user_id) FILTER (NOT abusive) AS net_users
FROM (SELECT *, ban_batch IS NOT NULL OR user_id IN (FROM banned_user) AS abusive FROM screened) GROUP BY day, ad_id"""


def click_fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts with coordinated ad clicks."""
    tables = ParquetTables(spark, data_dir)
    return abuse.detect_fraud_rings(tables.ad_clicks, tables.banned_users)


CLICK_FRAUD_RINGS_SQL = f"""
WITH RECURSIVE {sql.AD_CLICKS}, slots AS (
    SELECT DISTINCT user_id, ad_id, city, ts // 1000 AS tick FROM clicks WHERE user_id <> ''
), links AS (
    SELECT a.user_id, b.user_id AS other FROM slots a JOIN slots b USING (ad_id, city, tick)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 3
), reach AS (
    SELECT user_id AS origin, user_id FROM links UNION SELECT origin, other FROM reach JOIN links USING (user_id)
)
SELECT origin AS user_id, min(user_id) AS ring_id, count(*) AS ring_size,
    count(*) FILTER (reach.user_id IN (FROM banned_user)) AS banned_members
FROM reach GROUP BY origin"""


def ad_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an ad's clicks spike relative to the previous 24 hours."""
    return ads.detect_click_spikes(ParquetTables(spark, data_dir).ad_clicks)


AD_CLICK_SPIKES_SQL = f"""
WITH {sql.AD_CLICKS}, hours AS (
    SELECT ad_id, hour_start_ms, sum(n)::BIGINT AS click_count, max(n) AS top_user
    FROM (SELECT ad_id, ts // 3600000 * 3600000 AS hour_start_ms, user_id, count(*) AS n FROM clicks GROUP BY ALL)
    GROUP BY ALL
)
SELECT h.ad_id, h.hour_start_ms, h.click_count, coalesce(sum(p.click_count), 0)::BIGINT AS prior_clicks,
    h.top_user / h.click_count AS top_user_share
FROM hours h LEFT JOIN hours p
    ON p.ad_id = h.ad_id AND p.hour_start_ms BETWEEN h.hour_start_ms - 86400000 AND h.hour_start_ms - 1
WHERE h.click_count >= 20 GROUP BY ALL HAVING h.click_count * 24 > 5 * prior_clicks"""


def ad_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and orders per ad, using last-click attribution with a 24-hour lookback window."""
    tables = ParquetTables(spark, data_dir)
    return ads.attribute_orders_to_last_click(tables.ad_clicks, tables.actions)


AD_ORDER_ATTRIBUTION_SQL = f"""
WITH {sql.AD_CLICKS}, {sql.TYPED_ACTIONS}, placed AS (
    SELECT user_id::VARCHAR AS buyer, epoch_ms(t) AS ordered FROM typed
    WHERE order_product_ids IS NOT NULL AND t IS NOT NULL
), credited AS (
    SELECT ad_id, count(*) AS orders, count(DISTINCT buyer) AS buyers
    FROM placed ASOF JOIN (SELECT user_id, ts, min(ad_id) AS ad_id FROM clicks GROUP BY ALL)
        ON buyer = user_id AND ordered >= ts
    WHERE ordered - ts <= 86400000 GROUP BY ad_id
)
SELECT ad_id, count(*) AS click_count, coalesce(orders, 0) AS order_count, coalesce(buyers, 0) AS buyer_count
FROM clicks LEFT JOIN credited USING (ad_id) GROUP BY ALL"""


def ad_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of ad click arrival delays."""
    return ad_feed.compute_delay_distribution(ParquetTables(spark, data_dir).ad_clicks)


AD_FEED_LATENESS_SQL = f"""
WITH {sql.AD_CLICKS}, arrivals AS (
    SELECT epoch_us(received_at) // 1000 AS received, strftime(epoch_ms(received), '%Y-%m-%d') AS received_day,
        received - ts AS delay
    FROM clicks
)
SELECT received_day,
    list_max([s FOR s IN [0, 5, 60, 600, 3600, 7200, 86400] IF s * 1000 <= delay])::BIGINT AS delay_from_s,
    count(*) AS click_count,
    sum(click_count) OVER (PARTITION BY received_day ORDER BY delay_from_s NULLS FIRST)
        / sum(click_count) OVER (PARTITION BY received_day) AS share_so_far
FROM arrivals GROUP BY received_day, delay_from_s"""


def ad_unlisted_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas and cities in the ad feed with no match in the city table."""
    tables = ParquetTables(spark, data_dir)
    return ad_feed.find_unmatched_locations(tables.ad_clicks, tables.cities)


AD_UNLISTED_PLACES_SQL = f"""
WITH {sql.AD_CLICKS}, places AS (SELECT area, city, count(*) AS click_count FROM clicks GROUP BY ALL)
SELECT area, city, CASE WHEN '' IN (area, city) THEN 'incomplete'
    WHEN EXISTS (FROM city_info c WHERE lower(trim(c.area, ' ')) = lower(trim(p.area, ' '))
        AND lower(trim(city_name, ' ')) = lower(trim(city, ' '))) THEN 'case_or_spaces'
    ELSE 'unknown' END AS problem, click_count
FROM places p WHERE NOT EXISTS (FROM city_info c WHERE c.area = p.area AND city_name = city)"""


def daily_ad_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a daily JSON document of top ads per area, using only the city counter dump."""
    return rebuild_daily_rankings(
        ParquetTables(spark, data_dir), job_folder(spark, "daily-rankings")
    )


DAILY_AD_RANKINGS_SQL = f"""
WITH ad_totals AS (
    SELECT k[1] AS day, k[2] AS area, k[4] AS ad_id, sum(counter_value) AS n
    FROM (SELECT *, string_split(counter_key, ':') AS k FROM stored_city_counter) WHERE len(k) = 4 GROUP BY ALL
), {sql.AD_RANKINGS}
SELECT day, count(*) AS area_count,
    '{{' || string_agg(to_json(area)::VARCHAR || ':' || top_ads, ',' ORDER BY area) || '}}' AS rankings
FROM rankings GROUP BY day"""


def ad_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dumped user counters against the dumped city totals, per day and ad."""
    tables = ParquetTables(spark, data_dir)
    return counter_dumps.reconcile_counters(tables.user_counters, tables.city_counters)


AD_STORE_RECONCILIATION_SQL = """
WITH counters AS (
    SELECT string_split(counter_key, ':') AS k, 3 AS parts, 2 AS day_at, counter_value AS u, 0 AS c
    FROM stored_user_counter
    UNION ALL SELECT string_split(counter_key, ':'), 4, 1, 0, counter_value FROM stored_city_counter
)
SELECT CASE WHEN len(k) = parts THEN k[day_at] END AS day, CASE WHEN len(k) = parts THEN k[parts] END AS ad_id,
    sum(u)::BIGINT AS user_total, sum(c)::BIGINT AS city_total, sum(u - c)::BIGINT AS difference
FROM counters GROUP BY ALL"""
