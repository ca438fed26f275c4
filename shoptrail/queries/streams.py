"""Queries that run each streaming job until it has consumed the stored logs.

When the result depends on micro-batch boundaries, the log is replayed batch by batch.
Otherwise the source files are streamed directly, which avoids copying the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.analytics.abuse import BATCH_INTERVAL_S
from shoptrail.analytics.ads import USER_COUNTER_KEY
from shoptrail.condition import parse_flow_hops
from shoptrail.functions.formats import compose_key
from shoptrail.plans.deliveries import delivery_no
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.settings import DELIVERY_CUTOFFS, STANDARD_FLOW
from shoptrail.sources.replay import Replay
from shoptrail.sources.streams import StartPosition
from shoptrail.sources.tables import ParquetTables
from shoptrail.streaming import actions, ad_events, ad_totals, audit, blacklist, expiry
from shoptrail.workspace import job_folder


def _ad_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir).stream("ads_log")


def _replay_ad_deliveries(
    spark: SparkSession, data_dir: str, per_batch: int | None = None
) -> Replay:
    return Replay(
        ParquetTables(spark, data_dir).ad_messages, col("batch_no"), per_batch
    )


def _replay_weekly_actions(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Replay:
    action_log = ParquetTables(spark, data_dir).actions
    return Replay(
        action_log.select("action_date", *columns), delivery_no(DELIVERY_CUTOFFS)
    )


def ad_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ad stream into a typed table partitioned by day and return the table."""
    job = ad_events.AdIngest(spark, job_folder(spark, "ad-ingest"))
    job.catch_up(_ad_stream(spark, data_dir))
    return job.clicks()


AD_LOG_INGEST_SQL = f"WITH {sql.AD_CLICKS} SELECT msg_id, ts, day, area, city, user_id, ad_id FROM clicks"


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the blacklist job and return each banned user with their admitted and dropped click counts."""
    job = blacklist.BlacklistJob(spark, job_folder(spark, "blacklist"))
    job.replay(_replay_ad_deliveries(spark, data_dir))
    return job.bans()


AD_BLACKLIST_SQL = f"""
WITH {sql.SCREENED_CLICKS}
SELECT user_id, ban_batch, count(*) FILTER (admitted) AS admitted_clicks,
    count(*) FILTER (NOT admitted) AS dropped_clicks
FROM screened WHERE ban_batch IS NOT NULL GROUP BY ALL"""


def ad_blacklist_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the blacklist job from a previous run's blacklist and counters and return all banned users."""
    tables = ParquetTables(spark, data_dir)
    job = blacklist.BlacklistJob(spark, job_folder(spark, "blacklist"))
    job.take_over(tables.banned_users, tables.user_counters)
    job.replay(_replay_ad_deliveries(spark, data_dir))
    return job.bans().drop("admitted_clicks")


_LISTED_AFTER_WARM_START = f"""{sql.AD_CLICKS}, counters AS (
    SELECT user_id, batch_no,
        coalesce(counter_value, 0) + count(*) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch_no) AS n
    FROM clicks LEFT JOIN stored_user_counter ON counter_key = concat_ws(':', user_id, day, ad_id)
), listed AS (
    SELECT user_id, min(batch_no) AS ban_batch FROM counters ANTI JOIN banned_user USING (user_id)
    WHERE n >= 100 GROUP BY user_id
    UNION ALL SELECT user_id, NULL FROM banned_user
)"""

AD_BLACKLIST_WARM_START_SQL = f"""
WITH {_LISTED_AFTER_WARM_START}
SELECT user_id, ban_batch, count(msg_id) FILTER (ban_batch IS NULL OR batch_no > ban_batch) AS dropped_clicks
FROM listed LEFT JOIN clicks USING (user_id) GROUP BY user_id, ban_batch"""


def realtime_ads_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ad-click job and return its blacklist, counters, totals and rankings as key-value rows."""
    job = blacklist.AdClickJob(spark, job_folder(spark, "ad-clicks"))
    job.replay(_replay_ad_deliveries(spark, data_dir))
    return job.key_value_export()


REALTIME_ADS_RUN_SQL = f"""
WITH {sql.SCREENED_CLICKS}, ad_totals AS (
    SELECT day, area, ad_id, count(*) AS n FROM screened WHERE admitted GROUP BY ALL
), {sql.AD_RANKINGS}
SELECT 'blacklist' AS store_key, user_id AS field, '1' AS content FROM bans
UNION ALL SELECT 'user:day:adsclick', concat_ws(':', user_id, day, ad_id), count(*)::VARCHAR
    FROM screened WHERE admitted GROUP BY user_id, day, ad_id
UNION ALL SELECT 'day:area:city:adsCount', concat_ws(':', day, area, city, ad_id), count(*)::VARCHAR
    FROM screened WHERE admitted GROUP BY day, area, city, ad_id
UNION ALL SELECT 'area:ads:top3:' || day, area, top_ads FROM rankings"""


def realtime_ads_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the ad-click job halfway through, restart it and return its audit log."""
    return audit.simulate_restart(
        spark,
        _replay_ad_deliveries(spark, data_dir),
        job_folder(spark, "restart-drill"),
    )


REALTIME_ADS_RESTART_SQL = f"""
WITH {sql.SCREENED_CLICKS}
SELECT batch_no, count(*) FILTER (admitted IS NULL) AS rejected_lines, count(*) FILTER (NOT admitted) AS dropped_clicks,
    count(*) FILTER (admitted) AS admitted_clicks, count(DISTINCT user_id) FILTER (ban_batch = batch_no) AS new_bans,
    (sum(admitted_clicks) OVER (ORDER BY batch_no))::BIGINT AS stored_total
FROM ads_log LEFT JOIN screened USING (msg_id, batch_no) GROUP BY batch_no"""


def ad_topic_live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the long-running ad-click job with a 5-second trigger and return its audit log.

    A directory simulates the topic. The job starts from the latest offset, receives one batch of the stored log per
    trigger, and is stopped once it has caught up. ``python -m shoptrail ads`` runs the same job on Kafka.
    """
    topic = _replay_ad_deliveries(spark, data_dir)
    store_dir = job_folder(spark, "live-ads")
    # As with a real topic, the trigger determines micro-batch boundaries, so ignore the stored batch numbers.
    live_stream = StartPosition(spark, store_dir, topic.path).apply(topic.stream)
    topic.stream = live_stream.withColumn("batch_no", lit(None).cast("int"))
    job = audit.AuditedAdClickJob(spark, store_dir)
    job.replay(topic, interval_s=BATCH_INTERVAL_S)
    return job.ledger.read()


def ad_feed_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start at the ad feed's latest offset, process a backlog two source batches at a time and audit each one."""
    return audit.simulate_outage(
        spark,
        _replay_ad_deliveries(spark, data_dir, per_batch=2),
        job_folder(spark, "outage-drill"),
    )


AD_FEED_CATCH_UP_SQL = f"""
WITH {sql.AD_CLICKS}, deliveries AS (
    SELECT batch_no, CASE WHEN turn > 1 THEN (turn + 1) // 2 END::INTEGER AS read_in
    FROM (SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS turn FROM ads_log GROUP BY batch_no)
), bans AS (
    SELECT user_id, min(read_in) AS banned_in FROM (
        SELECT * FROM clicks JOIN deliveries USING (batch_no) WHERE read_in IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, day, ad_id ORDER BY read_in) = 100
    ) GROUP BY user_id
), fates AS (
    SELECT batch_no, read_in, CASE WHEN read_in IS NULL THEN 'skipped' WHEN ad_id IS NULL THEN 'rejected'
        WHEN read_in > banned_in THEN 'dropped' ELSE 'admitted' END AS fate
    FROM ads_log JOIN deliveries USING (batch_no)
        LEFT JOIN clicks USING (msg_id, batch_no) LEFT JOIN bans USING (user_id)
)
SELECT batch_no, read_in, count(*) FILTER (fate = 'skipped') AS skipped_messages,
    count(*) FILTER (fate = 'rejected') AS rejected_lines, count(*) FILTER (fate = 'dropped') AS dropped_clicks,
    count(*) FILTER (fate = 'admitted') AS admitted_clicks
FROM fates GROUP BY batch_no, read_in"""


def ad_store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ad-click job and return the key-value entries changed by each batch."""
    job = blacklist.AdClickJob(spark, job_folder(spark, "ad-clicks"), feed_changes=True)
    job.replay(_replay_ad_deliveries(spark, data_dir))
    return job.change_feed.read()


AD_STORE_CHANGE_FEED_SQL = f"""
WITH {sql.SCREENED_CLICKS}, admitted AS (SELECT * FROM screened WHERE admitted), leaders AS (
    SELECT t.batch_no, day, area, ad_id, count(*) AS n
    FROM (SELECT DISTINCT batch_no, day, area FROM admitted) t JOIN admitted a USING (day, area)
    WHERE a.batch_no <= t.batch_no GROUP BY t.batch_no, day, area, ad_id
    QUALIFY row_number() OVER (PARTITION BY t.batch_no, day, area ORDER BY n DESC, ad_id) <= 3
), rankings AS (
    SELECT batch_no, day, area,
        '[' || string_agg('{{' || to_json(ad_id)::VARCHAR || ':' || n || '}}', ',' ORDER BY n DESC, ad_id) || ']' AS top
    FROM leaders GROUP BY batch_no, day, area
)
SELECT ban_batch AS batch_no, 'blacklist' AS store_key, user_id AS field, '1' AS content FROM bans
UNION ALL SELECT batch_no, 'user:day:adsclick', concat_ws(':', user_id, day, ad_id),
        (sum(count(*)) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch_no))::VARCHAR
    FROM admitted GROUP BY batch_no, user_id, day, ad_id
UNION ALL SELECT batch_no, 'day:area:city:adsCount', concat_ws(':', day, area, city, ad_id),
        (sum(count(*)) OVER (PARTITION BY day, area, city, ad_id ORDER BY batch_no))::VARCHAR
    FROM admitted GROUP BY batch_no, day, area, city, ad_id
UNION ALL SELECT batch_no, 'area:ads:top3:' || day, area, top
    FROM rankings QUALIFY top IS DISTINCT FROM lag(top) OVER (PARTITION BY day, area ORDER BY batch_no)"""


def ad_blacklist_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the blacklist job with bans that expire after two days without abuse and return the ban history."""
    job = expiry.ExpiringBlacklistJob(spark, job_folder(spark, "expiring-blacklist"))
    job.replay(_replay_ad_deliveries(spark, data_dir))
    return job.bans()


AD_BLACKLIST_EXPIRY_SQL = f"""
WITH {sql.AD_CLICKS}, clocks AS (
    SELECT batch_no, max(max(received_at)) OVER (ORDER BY batch_no) AS clock FROM ads_log GROUP BY batch_no
), due AS (
    SELECT c.batch_no, min(later.batch_no) AS due_batch
    FROM clocks c LEFT JOIN clocks later ON epoch_us(later.clock) - epoch_us(c.clock) >= 48 * 3600000000 GROUP BY ALL
), abuses AS (
    SELECT DISTINCT user_id, batch_no FROM clicks
    QUALIFY count(*) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch_no) >= 100
), starts AS (
    SELECT *, lag(due_batch) OVER (PARTITION BY user_id ORDER BY batch_no) < batch_no AS banned_anew
    FROM abuses JOIN due USING (batch_no)
), terms AS (
    SELECT user_id, min(batch_no) AS ban_batch, max(batch_no) AS last_abuse_batch,
        last(due_batch ORDER BY batch_no) AS release_batch
    FROM (SELECT *, count(*) FILTER (banned_anew) OVER (PARTITION BY user_id ORDER BY batch_no) AS term FROM starts)
    GROUP BY user_id, term
)
SELECT user_id, ban_batch, last_abuse_batch, release_batch,
    count(*) FILTER (batch_no > ban_batch AND batch_no <= coalesce(release_batch, batch_no)) AS dropped_clicks
FROM terms JOIN clicks USING (user_id) GROUP BY ALL"""


def ad_counter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a previous run's state, archive counters after two days and return both tiers and the bans."""
    tables = ParquetTables(spark, data_dir)
    job = expiry.ArchivingJob(spark, job_folder(spark, "tiered-counters"))
    job.take_over_stores(
        tables.banned_users, tables.user_counters, tables.city_counters
    )
    job.replay(_replay_ad_deliveries(spark, data_dir))
    return job.contents()


AD_COUNTER_RETENTION_SQL = f"""
WITH {_LISTED_AFTER_WARM_START}, admitted AS (
    SELECT * FROM clicks c ANTI JOIN listed l ON c.user_id = l.user_id AND coalesce(batch_no > ban_batch, true)
), counts AS (
    SELECT 'user' AS store, counter_key AS entry_key, counter_value AS n FROM stored_user_counter
    UNION ALL SELECT 'city', counter_key, counter_value FROM stored_city_counter
    UNION ALL SELECT 'user', concat_ws(':', user_id, day, ad_id), 1 FROM admitted
    UNION ALL SELECT 'city', concat_ws(':', day, area, city, ad_id), 1 FROM admitted
), dated AS (
    SELECT *, split_part(entry_key, ':', CASE store WHEN 'user' THEN 2 ELSE 1 END) AS written,
        try_strptime(written, '%Y-%m-%d') AS d
    FROM counts
)
SELECT store, entry_key, sum(n)::BIGINT AS counter_value,
    any_value(CASE WHEN strftime(d, '%Y-%m-%d') = written AND length(written) = 10 AND written >= '0001'
        AND epoch_ms(d) // 86400000 <= (SELECT epoch_us(max(received_at)) // 86400000000 - 2 FROM ads_log)
        THEN 'archive' ELSE 'live' END) AS tier
FROM dated GROUP BY store, entry_key
UNION ALL SELECT 'blacklist', user_id, NULL, 'live' FROM listed"""


def ad_clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running click totals per day, area, city and ad."""
    job = ad_totals.DailyTotals(spark, job_folder(spark, "daily-totals"))
    job.catch_up(_ad_stream(spark, data_dir))
    return job.results.read()


AD_CLICKS_DAILY_SQL = f"""
WITH {sql.AD_CLICKS} SELECT day, area, city, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL"""


def area_ads_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a JSON ranking of the three most clicked ads per day and area."""
    job = ad_totals.AreaRankings(spark, job_folder(spark, "area-rankings"))
    job.catch_up(_ad_stream(spark, data_dir))
    return job.rankings.read()


AREA_ADS_TOP3_SQL = f"""
WITH {sql.AD_CLICKS}, ad_totals AS (SELECT day, area, ad_id, count(*) AS n FROM clicks GROUP BY ALL), {sql.AD_RANKINGS}
SELECT * FROM rankings"""


def ad_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert click counts from the stream, adding them to a previous run's daily totals."""
    job = ad_totals.DumpedTotals(spark, job_folder(spark, "dumped-totals"))
    job.take_over(ParquetTables(spark, data_dir).city_counters)
    job.catch_up(_ad_stream(spark, data_dir))
    return job.totals()


AD_TOTALS_UPSERT_SQL = f"""
WITH {sql.AD_CLICKS}, added AS (
    SELECT concat_ws(':', day, area, city, ad_id) AS counter_key, count(*) AS n FROM clicks GROUP BY ALL
)
SELECT counter_key, coalesce(s.counter_value, 0) + coalesce(n, 0) AS counter_value,
    CASE WHEN s.counter_value IS NULL THEN 'inserted' WHEN n IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM stored_city_counter s FULL JOIN added USING (counter_key)"""


def stream_user_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running click counts per user, day and ad."""
    job = ad_totals.UserCounters(spark, job_folder(spark, "user-counters"))
    job.catch_up(_ad_stream(spark, data_dir))
    counter_key = compose_key(*USER_COUNTER_KEY).alias("counter_key")
    return job.results.read().select(*USER_COUNTER_KEY, counter_key, "click_count")


STREAM_USER_AD_COUNTS_SQL = f"""
WITH {sql.AD_CLICKS}
SELECT user_id, day, ad_id, concat_ws(':', user_id, day, ad_id) AS counter_key, count(*) AS click_count
FROM clicks GROUP BY user_id, day, ad_id"""


def stream_ad_clicks_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad over a one-hour sliding window with a 10-minute slide."""
    job = ad_totals.LastHourCounts(spark, job_folder(spark, "last-hour"))
    job.catch_up(_ad_stream(spark, data_dir))
    return job.results.read()


STREAM_AD_CLICKS_LAST_HOUR_SQL = f"""
WITH {sql.AD_CLICKS}
SELECT ad_id, (ts // 600000 - back) * 600000 AS period_start_ms, count(*) AS click_count
FROM (SELECT *, unnest(range(6)) AS back FROM clicks) GROUP BY ALL"""


def stream_ad_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize hourly ad totals after a two-hour grace period and count late clicks separately."""
    job = ad_totals.FinalizedHourlyTotals(spark, job_folder(spark, "closed-hours"))
    job.replay(_replay_ad_deliveries(spark, data_dir))
    return job.results.read()


STREAM_AD_CLOSED_HOURS_SQL = f"""
WITH {sql.AD_CLICKS}, clock AS (
    SELECT batch_no, max(max(ts)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM clicks GROUP BY batch_no
), judged AS (
    SELECT ad_id, ts // 3600000 * 3600000 AS hour_start_ms,
        coalesce(hour_start_ms + 3 * 3600000 <= latest, false) AS late
    FROM clicks JOIN clock USING (batch_no)
)
SELECT ad_id, hour_start_ms, count(*) FILTER (NOT late) AS on_time_clicks, count(*) FILTER (late) AS late_clicks
FROM judged GROUP BY ad_id, hour_start_ms"""


def stream_ad_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running click counts per ad, gender and age band."""
    job = ad_totals.AdAudience(
        spark, job_folder(spark, "ad-audience"), ParquetTables(spark, data_dir)
    )
    job.catch_up(_ad_stream(spark, data_dir))
    return job.results.read()


STREAM_AD_AUDIENCE_SQL = f"""
WITH {sql.AD_CLICKS}
SELECT ad_id, u.user_id IS NOT NULL AS registered, gender, CASE WHEN age >= 1 THEN age // 10 * 10 END AS age_band,
    count(*) AS click_count
FROM (FROM clicks ANTI JOIN banned_user USING (user_id)) c LEFT JOIN user_info u ON c.user_id = u.user_id::VARCHAR
GROUP BY ALL"""


def stream_approx_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an approximate distinct user count per ad and day."""
    job = ad_totals.DailyReach(spark, job_folder(spark, "daily-reach"))
    job.catch_up(_ad_stream(spark, data_dir))
    return job.results.read()


def stream_ad_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clicks, regardless of how often or how late they are redelivered."""
    job = ad_events.UniqueClicks(spark, job_folder(spark, "unique-clicks"))
    job.replay(_replay_ad_deliveries(spark, data_dir))
    return job.clicks.read()


STREAM_AD_DEDUP_SQL = f"""
WITH {sql.AD_CLICKS} SELECT ts, area, city, user_id, ad_id, min(batch_no) AS first_batch FROM clicks GROUP BY ALL"""


def stream_ad_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more rapid clicks by the same user."""
    job = ad_events.ClickBursts(spark, job_folder(spark, "click-bursts"))
    job.catch_up(_ad_stream(spark, data_dir))
    return job.bursts()


STREAM_AD_CLICK_BURSTS_SQL = f"""
WITH {sql.AD_CLICKS}, pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM clicks
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000) OVER (PARTITION BY user_id ORDER BY ts) AS burst FROM pauses
)
SELECT user_id, min(ts) AS first_ms, max(ts) AS last_ms, count(*) AS click_count, count(DISTINCT ad_id) AS ad_count
FROM numbered GROUP BY user_id, burst HAVING click_count >= 5"""


def stream_ad_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ad and action streams and return orders placed within one hour after a click."""
    tables = ParquetTables(spark, data_dir)
    job = ad_events.OrderMatches(spark, job_folder(spark, "order-matches"))
    job.catch_up(tables.stream("ads_log"), tables.stream("user_visit_action"))
    return job.matches.read()


STREAM_AD_ORDER_MATCHES_SQL = f"""
WITH {sql.AD_CLICKS}, {sql.TYPED_ACTIONS}
SELECT msg_id, ad_id, o.user_id, session_id, action_time, epoch_ms(t) - ts AS lag_ms
FROM clicks c JOIN typed o ON c.user_id = o.user_id::VARCHAR
WHERE order_product_ids IS NOT NULL AND lag_ms BETWEEN 0 AND 3600000"""


def stream_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 10 categories as the action log arrives in weekly batches."""
    job = actions.LiveTopCategories(spark, job_folder(spark, "live-categories"))
    job.replay(_replay_weekly_actions(spark, data_dir, job.COLUMNS))
    return job.ranking.read()


STREAM_CATEGORY_TOP10_SQL = f"""
WITH {sql.CATEGORY_EVENTS}
SELECT *, row_number() OVER ({sql.CATEGORY_RANK_ORDER}) AS ranks
FROM (SELECT {sql.CATEGORY_COUNTS} FROM category_events GROUP BY ALL) QUALIFY ranks <= 10"""


def stream_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain conversion rates for the standard page flow as the action log arrives in weekly batches."""
    job = actions.LivePageConversion(
        spark, job_folder(spark, "live-conversion"), parse_flow_hops(STANDARD_FLOW)
    )
    job.replay(_replay_weekly_actions(spark, data_dir, job.COLUMNS))
    return job.rates.read()


STREAM_PAGE_CONVERSION_SQL = f"""
WITH {sql.TYPED_ACTIONS}, jumps AS (SELECT page_id, lead(page_id) OVER ({sql.SESSION_ORDER}) AS next_page FROM steps)
SELECT page_id || '->' || next_page AS page_jump, count(*) AS jump_count, visit_count,
    jump_count / visit_count AS jump_rate
FROM jumps JOIN (SELECT page_id, count(*) AS visit_count FROM typed GROUP BY ALL) USING (page_id)
WHERE page_id BETWEEN 1 AND 6 AND next_page = page_id::HUGEINT + 1 GROUP BY page_jump, visit_count"""
