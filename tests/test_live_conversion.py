"""Tests for streaming page conversion rates, including rows read and shuffled per micro-batch."""

import random

from shoptrail.condition import parse_flow_hops
from shoptrail.queries.settings import STANDARD_FLOW
from shoptrail.queries.streams import STREAM_PAGE_CONVERSION_SQL
from shoptrail.streaming.actions import LivePageConversion
from tests.support import (
    Inbox,
    make_action,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    work_done,
    write_tables,
)


def test_batch_shuffles_page_views_only_for_write_and_sort(spark, store):
    page_views = [
        make_action(
            str(session_id), f"2024-01-10 10:00:{second:02}", page_id=1 + second % 2
        )
        for session_id in range(50)
        for second in range(60)
    ]
    job = LivePageConversion(spark, store, parse_flow_hops([1, 2]))
    with work_done(spark) as metrics:
        job.publish(job.plan(make_df(spark, page_views, "user_visit_action")), 0)
    assert collect_sorted_rows(job.rates.read()) == [("1->2", 1_500, 1_500, 1.0)]
    assert metrics["shuffled"] < 2.5 * len(page_views)


def test_batch_finds_session_days_and_hours_in_single_scan(spark, tmp_path, store):
    inbox = Inbox(spark, tmp_path / "inbox", "user_visit_action")
    job = LivePageConversion(spark, store, parse_flow_hops([1, 2]))
    inbox.deliver(
        [
            make_action(str(session_id), "2024-01-09 23:00:00", page_id=1)
            for session_id in range(50)
        ]
    )
    job.catch_up(inbox.stream)
    page_views = [
        make_action(str(session_id), f"2024-01-10 10:00:{second:02}", page_id=2)
        for session_id in range(50)
        for second in range(60)
    ]
    inbox.deliver(page_views)
    with work_done(spark) as metrics:
        job.catch_up(inbox.stream)
    assert collect_sorted_rows(job.rates.read()) == [("1->2", 50, 50, 1.0)]
    assert metrics["read"] < 5.5 * len(page_views)


def test_rates_match_reference_after_each_batch_with_null_malformed_and_duplicate_rows(
    spark, tmp_path, store
):
    # The malformed timestamps are synthetic.
    timestamps = [
        None,
        "",
        "2024",
        "2024-01-11",
        "2024-01-11T10:00:00",
        "2024-02-30 10:00:00",
        "soon",
    ]
    timestamps += [
        f"2024-01-{day} {hour}:00:0{second}"
        for day in range(10, 16)
        for hour in (10, 23)
        for second in range(3)
    ]
    session_ids = [None, "", *["busy"] * 10, *map(str, range(30))]
    choice = random.Random(7).choice
    inbox = Inbox(spark, tmp_path / "inbox", "user_visit_action")
    ingested_rows = []
    job = LivePageConversion(spark, store, parse_flow_hops(STANDARD_FLOW))
    for batch_index, batch_size in enumerate((400, 40, 0, 40)):
        page_views = [
            make_action(
                choice(session_ids), choice(timestamps), page_id=choice([1, 2, 3, 4])
            )
            for _ in range(batch_size)
        ]
        page_views += page_views[:10] + ingested_rows[: batch_size // 4]
        inbox.deliver(page_views)
        job.catch_up(inbox.stream)
        ingested_rows += page_views
        data_dir = write_tables(
            tmp_path / f"shop-{batch_index}", user_visit_action=ingested_rows
        )
        assert_same_rows(
            job.rates.read(),
            connect_duckdb(data_dir).execute(STREAM_PAGE_CONVERSION_SQL).fetchall(),
        )
