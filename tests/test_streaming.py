"""Tests for streaming jobs with out-of-order batches, restarts and batch replay. All log lines are synthetic."""

import os
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail import session
from shoptrail.condition import parse_flow_hops
from shoptrail.queries import streams, upkeep
from shoptrail.queries.settings import STANDARD_FLOW
from shoptrail.queries.shared_sql import AD_CLICKS
from shoptrail.sources.streams import kafka_messages, messages_from_records
from shoptrail.sources.tables import ParquetTables
from shoptrail.streaming import actions, ad_events, ad_totals, audit, blacklist, expiry
from tests.odd_shop import DELIVERIES, generate_edge_case_tables
from tests.support import (
    Inbox,
    make_action,
    assert_same_rows,
    connect_duckdb,
    make_df,
    make_message,
    collect_sorted_rows,
    work_done,
)

EDGE_CASE_TABLES = generate_edge_case_tables()
BATCHES = {
    "ads_log": [
        [row for row in EDGE_CASE_TABLES["ads_log"] if row[1] == batch_no]
        for batch_no in DELIVERIES
    ],
    "user_visit_action": [
        EDGE_CASE_TABLES["user_visit_action"][start::3] for start in range(3)
    ],
}
EXACT_REACH_SQL = f"WITH {AD_CLICKS} SELECT day, ad_id, count(*), count(DISTINCT user_id) FROM clicks GROUP BY ALL"


def crash_before_commit(job, *inputs):
    """Fail the job after it writes a batch but before Spark commits it, so the batch is replayed on restart."""
    original_publish = job.publish

    def publish_and_fail(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        raise OSError("lost after the write")

    job.publish = publish_and_fail
    with pytest.raises(StreamingQueryException, match="lost after the write"):
        job.catch_up(*inputs)


@pytest.fixture
def run_with_restarts(spark, tmp_path, store):
    """Run a job on three batches of edge-case data, using a new instance for each and replaying the second."""

    def run(job_cls, *job_args, tables=("ads_log",), prepare=lambda job: None):
        def create_job():
            job = job_cls(spark, store, *job_args)
            prepare(job)
            return job

        inboxes = {table: Inbox(spark, tmp_path / table, table) for table in tables}
        inputs = [inbox.stream for inbox in inboxes.values()]
        for batch_index in range(3):
            for table, inbox in inboxes.items():
                inbox.deliver(BATCHES[table][batch_index])
            if batch_index == 1:
                crash_before_commit(create_job(), *inputs)
            create_job().catch_up(*inputs)
        return create_job()

    return run


@pytest.fixture
def expected(odd_shop):
    return lambda sql: connect_duckdb(odd_shop).execute(sql).fetchall()


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (ad_totals.DailyTotals, streams.AD_CLICKS_DAILY_SQL),
        (
            ad_totals.UserCounters,
            f"SELECT day, user_id, ad_id, click_count FROM ({streams.STREAM_USER_AD_COUNTS_SQL})",
        ),
        (ad_totals.LastHourCounts, streams.STREAM_AD_CLICKS_LAST_HOUR_SQL),
        (ad_totals.DailyReach, EXACT_REACH_SQL),
    ],
    ids=["daily totals", "user counters", "last hour", "reach"],
)
def test_running_aggregates(run_with_restarts, expected, kind, sql):
    assert_same_rows(run_with_restarts(kind).results.read(), expected(sql))


def test_ingest(run_with_restarts, expected):
    job = run_with_restarts(ad_events.AdIngest)
    assert_same_rows(job.clicks(), expected(streams.AD_LOG_INGEST_SQL))
    assert_same_rows(job.quarantine.read(), expected(upkeep.AD_LOG_REJECTS_SQL))


def test_area_rankings(run_with_restarts, expected):
    assert_same_rows(
        run_with_restarts(ad_totals.AreaRankings).rankings.read(),
        expected(streams.AREA_ADS_TOP3_SQL),
    )


def test_totals_seeded_from_snapshot(spark, odd_shop, run_with_restarts, expected):
    snapshot_df = ParquetTables(spark, odd_shop).city_counters
    job = run_with_restarts(
        ad_totals.DumpedTotals, prepare=lambda job: job.take_over(snapshot_df)
    )
    assert_same_rows(job.totals(), expected(streams.AD_TOTALS_UPSERT_SQL))


def test_audience(spark, odd_shop, run_with_restarts, expected):
    job = run_with_restarts(ad_totals.AdAudience, ParquetTables(spark, odd_shop))
    assert_same_rows(job.results.read(), expected(streams.STREAM_AD_AUDIENCE_SQL))


def test_finalized_hourly_totals(run_with_restarts, expected):
    job = run_with_restarts(ad_totals.FinalizedHourlyTotals)
    hourly_rows = expected(streams.STREAM_AD_CLOSED_HOURS_SQL)
    assert_same_rows(job.results.read(), hourly_rows)
    assert job.late_clicks.read().count() == sum(
        late_count for *_, late_count in hourly_rows
    )


def test_deduplicates_clicks(run_with_restarts, expected):
    assert_same_rows(
        run_with_restarts(ad_events.UniqueClicks).clicks.read(),
        expected(streams.STREAM_AD_DEDUP_SQL),
    )


def test_bursts(run_with_restarts, expected):
    assert_same_rows(
        run_with_restarts(ad_events.ClickBursts).bursts(),
        expected(streams.STREAM_AD_CLICK_BURSTS_SQL),
    )


def test_order_matches(run_with_restarts, expected):
    job = run_with_restarts(
        ad_events.OrderMatches, tables=("ads_log", "user_visit_action")
    )
    assert_same_rows(job.matches.read(), expected(streams.STREAM_AD_ORDER_MATCHES_SQL))


def test_top_categories(run_with_restarts, expected):
    job = run_with_restarts(actions.LiveTopCategories, tables=("user_visit_action",))
    assert_same_rows(job.ranking.read(), expected(streams.STREAM_CATEGORY_TOP10_SQL))


def test_page_conversion(run_with_restarts, expected):
    job = run_with_restarts(
        actions.LivePageConversion,
        parse_flow_hops(STANDARD_FLOW),
        tables=("user_visit_action",),
    )
    assert_same_rows(job.rates.read(), expected(streams.STREAM_PAGE_CONVERSION_SQL))


def test_ad_click_job_end_to_end(run_with_restarts, expected):
    job = run_with_restarts(audit.AuditedAdClickJob, 100, True)
    job.check_totals()
    assert_same_rows(job.change_feed.read(), expected(streams.AD_STORE_CHANGE_FEED_SQL))
    assert_same_rows(job.bans(), expected(streams.AD_BLACKLIST_SQL))
    assert_same_rows(job.key_value_export(), expected(streams.REALTIME_ADS_RUN_SQL))
    assert_same_rows(job.ledger.read(), expected(streams.REALTIME_ADS_RESTART_SQL))
    assert_same_rows(job.quarantine(), expected(upkeep.AD_LOG_REJECTS_SQL))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_expiring_bans(spark, run_with_restarts, expected, broadcast_limit):
    with session.temporary_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        job = run_with_restarts(expiry.ExpiringBlacklistJob)
    assert_same_rows(job.bans(), expected(streams.AD_BLACKLIST_EXPIRY_SQL))
    assert job.ledger.read().filter("event = 'ban'").count() == job.bans().count()


def test_archived_counters(spark, odd_shop, run_with_restarts, expected):
    tables = ParquetTables(spark, odd_shop)
    initial_state = tables.banned_users, tables.user_counters, tables.city_counters
    job = run_with_restarts(
        expiry.ArchivingJob, prepare=lambda job: job.take_over_stores(*initial_state)
    )
    assert_same_rows(job.contents(), expected(streams.AD_COUNTER_RETENTION_SQL))


def test_blacklist_warm_start(spark, odd_shop, run_with_restarts, expected):
    tables = ParquetTables(spark, odd_shop)
    initial_state = tables.banned_users, tables.user_counters
    job = run_with_restarts(
        blacklist.BlacklistJob, prepare=lambda job: job.take_over(*initial_state)
    )
    assert_same_rows(
        job.bans().drop("admitted_clicks"),
        expected(streams.AD_BLACKLIST_WARM_START_SQL),
    )


def test_ban_takes_effect_in_next_batch_without_restart(spark, tmp_path, store):
    batches = [
        [
            "1553040000000,N,Ash,u1,1",
            "1553040001000,N,Birch,u2,1",
            "1553126399999,N,Ash,u3,2",
        ],
        [
            "1553040002000,N,Ash,u1,1",
            "1553040003000,N,Ash,u1,3",
            "1553126400000,N,Ash,u3,2",
        ],
        ["bad,line"],
        [],
        ["1553126401000,S,Dune,u1,4", "1553040004000,N,Birch,u2,4"],
    ]
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = blacklist.AdClickJob(spark, store, 2, feed_changes=True)
    query = job.start(inbox.stream, interval_s=0.1)
    try:
        for lines in batches:
            inbox.deliver(
                [make_message(i, line, batch_no=None) for i, line in enumerate(lines)]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.bans()) == [("u1", 1, 3, 1)]
    assert job.admitted_clicks().count() == 7
    replayed_state = {
        (key, field): value
        for _, key, field, value in collect_sorted_rows(job.change_feed.read())
    }
    assert_same_rows(
        job.key_value_export(),
        [(*entry_key, value) for entry_key, value in replayed_state.items()],
    )
    assert collect_sorted_rows(job.rankings.read()) == [
        ("2019-03-20", "N", '[{"1":3},{"2":1},{"3":1}]'),
        ("2019-03-21", "N", '[{"2":1}]'),
    ]


def test_checkpoint_loss_preserves_bans(spark, tmp_path, store):
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = blacklist.BlacklistJob(spark, store, threshold=1)
    for _ in range(2):
        inbox.deliver([make_message(0, "5,N,Ash,u,1")])
        job.catch_up(inbox.stream)
    job.store = str(tmp_path / "no checkpoint here")
    with pytest.raises(ValueError, match="another checkpoint"):
        job.catch_up(inbox.stream)
    assert collect_sorted_rows(job.bans()) == [("u", 0, 1, 1)]


def test_batch_rewrites_only_affected_date_partitions(spark, tmp_path, store):
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = ad_totals.AreaRankings(spark, store)
    files_by_batch = []
    for lines in (["0,N,Ash,u,1", "86400000,N,Ash,u,1"], ["86400000,N,Ash,u,2"]):
        inbox.deliver([make_message(i, line) for i, line in enumerate(lines)])
        job.catch_up(inbox.stream)
        files_by_batch.append(
            [
                sorted(os.listdir(f"{store}/rankings/snapshot=1970-01-0{day}"))
                for day in (1, 2)
            ]
        )
    assert (
        files_by_batch[0][0] == files_by_batch[1][0]
        and files_by_batch[0][1] != files_by_batch[1][1]
    )


def count_rows_read_by_second_batch(
    spark, job, input_dir, table, first_batch, second_batch
):
    inbox = Inbox(spark, input_dir, table)
    inbox.deliver(first_batch)
    job.catch_up(inbox.stream)
    inbox.deliver(second_batch)
    with work_done(spark) as metrics:
        job.catch_up(inbox.stream)
    return metrics["read"]


@pytest.mark.parametrize("kind", [audit.AuditedAdClickJob, ad_totals.AreaRankings])
def test_batch_does_not_rescan_same_day_counters(spark, tmp_path, store, kind):
    clicks = [make_message(i, f"5,N,Ash,u{i},{i}") for i in range(5_000)]
    job = kind(spark, store)
    assert (
        count_rows_read_by_second_batch(
            spark, job, tmp_path / "inbox", "ads_log", clicks, clicks[:10]
        )
        < 200
    )


def test_burst_batch_reads_only_affected_days(spark, tmp_path, store):
    history = [
        make_message(i, f"{86_400_000 + i * 61_000},N,Ash,u,1") for i in range(3_000)
    ]
    other_day_clicks = [
        make_message(0, "5,N,Ash,u,1"),
        make_message(1, "999000000,N,Ash,u,1"),
    ]
    job = ad_events.ClickBursts(spark, store)
    assert (
        count_rows_read_by_second_batch(
            spark, job, tmp_path / "inbox", "ads_log", history, other_day_clicks
        )
        < 100
    )


def test_page_view_batch_reads_only_nearest_days_of_affected_sessions(
    spark, tmp_path, store
):
    history = [
        make_action(f"other {i}", "2024-01-12 10:00:00", page_id=9)
        for i in range(3_000)
    ]
    history += [
        make_action("s", "2024-01-10 23:00:00", page_id=1),
        make_action("s", "2024/01/01", page_id=3),
    ]
    late_views = [make_action("s", "2024-01-14 01:00:00", page_id=2)]
    job = actions.LivePageConversion(spark, store, parse_flow_hops([1, 2, 3]))
    assert (
        count_rows_read_by_second_batch(
            spark, job, tmp_path / "inbox", "user_visit_action", history, late_views
        )
        < 200
    )
    assert collect_sorted_rows(job.rates.read()) == [
        ("1->2", 1, 1, 1.0),
        ("2->3", 1, 1, 1.0),
    ]


def test_burst_spans_midnight(spark, tmp_path, store):
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = ad_events.ClickBursts(spark, store)
    inbox.deliver(
        [
            make_message(ts, f"{ts},N,Ash,u,1")
            for ts in range(86_300_000, 86_600_000, 60_000)
        ]
    )
    job.catch_up(inbox.stream)
    assert collect_sorted_rows(job.bursts()) == [("u", 86_300_000, 86_540_000, 5, 1)]


def test_hot_user_key_is_salted_across_state_partitions(spark, tmp_path, store):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "20")
    clicks, orders = (
        Inbox(isolated_spark, tmp_path / table, table)
        for table in ("ads_log", "user_visit_action")
    )
    clicks.deliver([make_message(i, "5,N,Ash,13,1") for i in range(300)])
    ad_events.OrderMatches(isolated_spark, store).catch_up(clicks.stream, orders.stream)
    state_df = (
        isolated_spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{store}/checkpoint")
    )
    assert state_df.select("partition_id").distinct().count() > 6
    assert "14" in os.listdir(f"{store}/salts")


def test_cluster_uses_rocksdb_without_changing_session_config(
    spark, monkeypatch, run_with_restarts, expected
):
    monkeypatch.setattr(session, "is_local_mode", lambda spark: False)
    job = run_with_restarts(ad_totals.DailyTotals)
    assert_same_rows(job.results.read(), expected(streams.AD_CLICKS_DAILY_SQL))
    assert (
        "RocksDBStateStoreProvider"
        in Path(job.store, "checkpoint/offsets/0").read_text()
    )
    assert all(spark.conf.get(key, None) is None for key in session.DISK_STATE)


def test_late_click_merges_two_bursts(spark, tmp_path, store):
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = ad_events.ClickBursts(spark, store)
    bursts_by_batch = []
    for clicks in (
        [(0, 1), (10, 1), (120_010, 1), (120_020, 2), (180_021, 3)],
        [(60_010, 1)],
    ):
        inbox.deliver(
            [make_message(ts, f"{ts},N,Ash,u,{ad_id}") for ts, ad_id in clicks]
        )
        job.catch_up(inbox.stream)
        bursts_by_batch.append(collect_sorted_rows(job.bursts(min_clicks=2)))
    assert bursts_by_batch == [
        [("u", 0, 10, 2, 1), ("u", 120_010, 120_020, 2, 2)],
        [("u", 0, 120_020, 5, 2)],
    ]


def test_late_event_retracts_published_page_transition(spark, tmp_path, store):
    inbox = Inbox(spark, tmp_path / "inbox", "user_visit_action")
    job = actions.LivePageConversion(spark, store, parse_flow_hops([1, 2]))
    rates_by_batch = []
    for views in ([("10:00:00", 1), ("14:00:00", 2)], [("12:00:00", 9)]):
        inbox.deliver(
            [
                make_action("s", f"2024-01-10 {time}", page_id=page)
                for time, page in views
            ]
        )
        job.catch_up(inbox.stream)
        rates_by_batch.append(collect_sorted_rows(job.rates.read()))
    assert rates_by_batch == [[("1->2", 1, 1, 1.0)], []]


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    received_at = datetime(2024, 1, 22, tzinfo=timezone.utc)
    records = [
        (partition, offset, received_at, "5,岚,Ash,u,1".encode())
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = messages_from_records(make_df(spark, records, schema))
    assert messages_df.dtypes == make_df(spark, [], "ads_log").dtypes
    assert len({row.msg_id for row in messages_df.collect()}) == 4
    assert messages_df.first().line == "5,岚,Ash,u,1"


def test_kafka_source_applies_consumer_options_and_batch_size_limit(spark):
    mock_spark = Mock()
    schema = "partition int, offset long, timestamp timestamp, value binary"
    mock_spark.readStream.load.return_value = make_df(spark, [], schema)
    kafka_messages(
        mock_spark,
        "broker:9092",
        "ads",
        messages_per_batch=500,
        options={"kafka.group.id": "shop"},
    )
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ads",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "kafka.group.id": "shop",
    }


def test_simulated_live_run_accounts_for_every_message(spark, odd_shop):
    ledger = streams.ad_topic_live_run(spark, odd_shop).collect()
    assert sum(
        row.rejected_lines + row.dropped_clicks + row.admitted_clicks for row in ledger
    ) == len(EDGE_CASE_TABLES["ads_log"])
    assert max(row.stored_total for row in ledger) == sum(
        row.admitted_clicks for row in ledger
    )
    assert (
        len(ledger) == len(DELIVERIES) and sum(row.dropped_clicks for row in ledger) > 0
    )
