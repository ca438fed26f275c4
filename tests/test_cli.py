import os

import pyarrow.parquet as pq
import pytest

from shoptrail import cli
from shoptrail.queries.catalog import all_queries
from shoptrail.session import DEFAULTS
from shoptrail.streaming.audit import AuditedAdClickJob
from tests.odd_shop import generate_edge_case_tables
from tests.support import Inbox, make_message, collect_sorted_rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark):
    """Unset config added by CLI commands after each test, since they reuse the shared SparkSession."""
    unset_keys = [key for key in DEFAULTS if spark.conf.get(key, None) is None]
    yield
    for key in unset_keys:
        spark.conf.unset(key)


def test_publishes_reports_for_stored_task(spark, odd_shop, store):
    assert (
        cli.main(
            ["reports", "--input", odd_shop, "--output", store, "--task", "task-07"]
        )
        == 0
    )
    assert len(os.listdir(store)) == 4
    for report in os.listdir(store):
        assert collect_sorted_rows(
            spark.read.parquet(f"{store}/{report}").select("task_id").distinct()
        ) == [("task-07",)]


@pytest.mark.parametrize("condition", ['{"startAge": "x"}', ""])
def test_invalid_condition_fails_before_any_write(odd_shop, store, condition):
    assert (
        cli.main(
            [
                "reports",
                "--input",
                odd_shop,
                "--output",
                store,
                "--condition",
                condition,
            ]
        )
        == 1
    )
    assert not os.path.exists(store)


def test_accepts_date_column_alias_and_preserves_reports_on_schema_mismatch(
    spark, tmp_path, store
):
    input_dir = write_tables(tmp_path / "shop", **generate_edge_case_tables())
    actions = pq.read_table(f"{input_dir}/user_visit_action.parquet").rename_columns(
        {"action_date": "date"}
    )
    wrong_type_actions = actions.drop_columns("page_id").append_column(
        "page_id", actions["page_id"].cast("string")
    )
    outcomes = []
    for variant in (actions, actions.drop_columns("date"), wrong_type_actions):
        pq.write_table(variant, f"{input_dir}/user_visit_action.parquet")
        exit_code = cli.main(
            ["reports", "--input", input_dir, "--output", store, "--task", "task-07"]
        )
        stored_reports = [
            collect_sorted_rows(spark.read.parquet(f"{store}/{name}"))
            for name in sorted(os.listdir(store))
        ]
        outcomes.append((exit_code, stored_reports))
    reports = outcomes[0][1]
    assert all(reports) and outcomes == [(0, reports), (1, reports), (1, reports)]


def test_rerun_with_same_store_resumes_change_feed(spark, tmp_path, store):
    messages = [make_message(i, "5,N,Ash,u,1", batch_no=i) for i in range(2)]
    for input_rows in (
        messages[:1],
        [make_message(0, "no longer readable"), messages[1]],
    ):
        path_args = [
            "--input",
            write_tables(tmp_path / "shop", ads_log=input_rows),
            "--output",
            str(tmp_path),
        ]
        assert (
            cli.main(["query", "ad_store_change_feed", *path_args, "--store", store])
            == 0
        )
    change_feed = spark.read.parquet(f"{tmp_path}/ad_store_change_feed").filter(
        "store_key = 'user:day:adsclick'"
    )
    assert collect_sorted_rows(change_feed.select("batch_no", "content")) == [
        (0, "1"),
        (1, "2"),
    ]


def test_start_latest_skips_existing_files_and_resumes_on_restart(
    spark, tmp_path, store
):
    (tmp_path / "inbox").mkdir()
    for ad_id in ("before the start", "during the outage"):
        (tmp_path / "inbox" / f"{ad_id} 100%.log").write_text(f"5,N,Ash,u,{ad_id}\n")
        assert (
            cli.main(
                [
                    "ads",
                    "--text",
                    f"{tmp_path}/inbox",
                    "--store",
                    store,
                    "--start",
                    "latest",
                    "--once",
                ]
            )
            == 0
        )
    assert collect_sorted_rows(
        AuditedAdClickJob(spark, store).admitted_clicks().select("ad_id")
    ) == [("during the outage",)]


def test_ad_job_applies_threshold_option(spark, tmp_path, store):
    Inbox(spark, tmp_path / "inbox", "ads_log").deliver(
        [make_message(msg_id, "5,N,Ash,u,1") for msg_id in range(3)]
    )
    path_args = ["--folder", str(tmp_path / "inbox"), "--store", store]
    assert cli.main(["ads", *path_args, "--threshold", "3", "--once", "--audit"]) == 0
    assert collect_sorted_rows(AuditedAdClickJob(spark, store).ledger.read()) == [
        (0, 0, 0, 3, 1, 3)
    ]


def test_ad_job_reads_text_files_and_imports_existing_bans(
    spark, tmp_path, odd_shop, store
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "clicks.log").write_text(
        "5,N,Ash,u,1\n5,N,Ash,nobody,1\nno click\n"
    )
    path_args = [
        "--text",
        str(tmp_path / "inbox"),
        "--store",
        store,
        "--take-over",
        odd_shop,
    ]
    assert cli.main(["ads", *path_args, "--once", "--audit"]) == 0
    assert collect_sorted_rows(AuditedAdClickJob(spark, store).ledger.read()) == [
        (0, 1, 1, 1, 0, 1)
    ]


def test_streaming_query_runs_with_default_settings(spark, odd_shop, store):
    assert (
        cli.main(["query", "ad_clicks_daily", "--input", odd_shop, "--output", store])
        == 0
    )
    assert not spark.read.parquet(f"{store}/ad_clicks_daily").isEmpty()


def test_every_query_is_listed_with_a_description(capsys):
    cli.main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
