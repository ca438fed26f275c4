"""Tests for archiving counters from the live store. All log lines and keys are synthetic."""

from datetime import datetime, timezone
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.functions.times import DAY_MS, DAY_S
from shoptrail.queries.streams import AD_COUNTER_RETENTION_SQL
from shoptrail.sources.tables import ParquetTables
from shoptrail.streaming.expiry import ArchivingJob
from tests.support import (
    Inbox,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    work_done,
    write_tables,
)


def make_batch_rows(day, lines, batch_no=0):
    received_at = datetime.fromtimestamp(day * DAY_S, timezone.utc)
    return [
        (batch_no * 10_000 + i, batch_no, received_at, line)
        for i, line in enumerate(lines)
    ]


def make_click_line(day, user_id="u"):
    return f"{day * DAY_MS},N,Ash,{user_id},1"


def test_archiving_scans_expiring_day_once_and_skips_archived_days(
    spark, tmp_path, store
):
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = ArchivingJob(spark, store)
    num_users = 3_000
    inbox.deliver(
        make_batch_rows(
            0,
            [
                *[make_click_line(0, user_id) for user_id in range(num_users)],
                make_click_line(9_000),
            ],
        )
    )
    job.catch_up(inbox.stream)
    rows_read = []
    for day in (2, 3):
        inbox.deliver(make_batch_rows(day, [make_click_line(day)]))
        with work_done(spark) as metrics:
            job.catch_up(inbox.stream)
        rows_read.append(metrics["read"])
    assert collect_sorted_rows(job.contents().groupBy("tier").count()) == [
        ("archive", num_users + 1),
        ("live", 6),
    ]
    assert rows_read[0] < 2.1 * num_users
    assert rows_read[1] < 100


def test_archiving_recovers_from_failure_with_malformed_late_and_duplicate_clicks(
    spark, tmp_path, store
):
    initial_state = {
        "banned_user": [("banned",)],
        "stored_user_counter": [
            ("u:1970-01-01:1", 7),
            ("u:1970-01-04:1", -3),
            ("u:1970-02-30:1", 1),
            ("", 2),
        ],
        "stored_city_counter": [("1970-01-03:N:Ash:1", 5), ("no day", 4)],
    }
    tables = ParquetTables(spark, write_tables(tmp_path, **initial_state))
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = ArchivingJob(spark, store)
    delivered_rows = []
    job.take_over_stores(
        tables.banned_users, tables.user_counters, tables.city_counters
    )
    edge_cases = [
        None,
        "",
        "bad,line",
        make_click_line(3, ""),
        make_click_line(3, "a:b"),
        make_click_line(3, "banned"),
        make_click_line(9_000),
    ]
    batches = [
        (
            3,
            [
                *edge_cases,
                make_click_line(0),
                make_click_line(2),
                make_click_line(3),
                make_click_line(3),
                make_click_line(2, "idle"),
            ],
        ),
        (
            4,
            [
                *edge_cases,
                make_click_line(0),
                make_click_line(2),
                make_click_line(2, "late"),
                make_click_line(4),
            ],
        ),
        (4, [make_click_line(2), make_click_line(3), make_click_line(5)]),
        (7, [make_click_line(3), make_click_line(7)]),
        (7, []),
        (9, [make_click_line(2), make_click_line(9)]),
    ]
    for batch_no, (day, lines) in enumerate(batches):
        delivered_rows += make_batch_rows(day, lines, batch_no)
        inbox.deliver(make_batch_rows(day, lines, batch_no))
        if batch_no == 1:
            with patch.object(
                job.live, "upsert", side_effect=OSError("lost during the move")
            ):
                with pytest.raises(
                    StreamingQueryException, match="lost during the move"
                ):
                    job.catch_up(inbox.stream)
        job.catch_up(inbox.stream)
        input_dir = write_tables(
            tmp_path / f"shop-{batch_no}", ads_log=delivered_rows, **initial_state
        )
        assert_same_rows(
            job.contents(),
            connect_duckdb(input_dir).execute(AD_COUNTER_RETENTION_SQL).fetchall(),
        )
