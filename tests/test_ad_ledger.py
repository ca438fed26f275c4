"""Tests for the ad-click job's audit ledger and rows read per batch. All log lines are synthetic."""

from shoptrail.streaming.ad_totals import AreaRankings
from shoptrail.streaming.audit import AuditedAdClickJob
from tests.support import Inbox, make_message, collect_sorted_rows, work_done


def count_rows_read(spark, job, inbox, lines):
    inbox.deliver(
        [make_message(msg_id, line, batch_no=None) for msg_id, line in enumerate(lines)]
    )
    with work_done(spark) as metrics:
        job.catch_up(inbox.stream)
    return metrics["read"]


def test_ledger_does_not_rescan_messages(spark, tmp_path, store):
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = AuditedAdClickJob(spark, store)
    lines = ["5,N,Ash,u,1"] * 3_000
    assert count_rows_read(spark, job, inbox, lines) < 2.5 * len(lines)
    assert collect_sorted_rows(job.ledger.read()) == [(0, 0, 0, 3_000, 1, 3_000)]


def test_rankings_are_computed_once_for_both_tables(spark, tmp_path, store):
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = AreaRankings(spark, store)
    lines = [f"5,N,Ash,u,{ad_id}" for ad_id in range(3_000)]
    assert count_rows_read(spark, job, inbox, lines) < 2.5 * len(lines)
    expected = [("1970-01-01", "N", '[{"0":1},{"1":1},{"10":1}]')]
    assert (
        collect_sorted_rows(job.rankings.read())
        == collect_sorted_rows(job.rankings.latest.read())
        == expected
    )


def test_ledger_counts_each_null_malformed_and_duplicate_line_once(
    spark, tmp_path, store
):
    inbox = Inbox(spark, tmp_path / "inbox", "ads_log")
    job = AuditedAdClickJob(spark, store, threshold=2)
    for lines in (
        [None, "", "bad,line"],
        ["5,N,Ash,u,1", "5,N,Ash,u,1", "5,,,,1"],
        [],
        ["5,N,Ash,u,1", "5,N,,v,2"],
    ):
        inbox.deliver([make_message(0, line, batch_no=None) for line in lines])
        job.catch_up(inbox.stream)
    job.check_totals()
    assert collect_sorted_rows(job.ledger.read()) == [
        (0, 3, 0, 0, 0, 0),
        (1, 0, 0, 3, 1, 3),
        (3, 0, 1, 1, 0, 4),
    ]
    assert collect_sorted_rows(job.rankings.read()) == [
        ("1970-01-01", "", '[{"1":1}]'),
        ("1970-01-01", "N", '[{"1":2},{"2":1}]'),
    ]
