"""Tests for action log batch imports and user data erasure. All rows are synthetic."""

import pytest
from pyspark.sql.functions import col, concat, lit, to_date

from shoptrail.plans import erasure
from shoptrail.plans.imports import ImportedLog
from shoptrail.sinks.parquet import ReportFolder
from shoptrail.sources.schemas import SchemaMismatch
from shoptrail.sources.tables import ParquetTables
from tests.support import (
    make_action,
    make_df,
    make_message,
    collect_sorted_rows,
    write_tables,
)


def test_imports_string_and_typed_batches_once_and_rejects_schema_mismatches(
    spark, tmp_path, store, capsys
):
    rows = [
        make_action("s", "2024-03-10 02:30:00", click_category_id=4),
        make_action("s", "2024-03-10 05:30:00", page_id=2),
    ]
    actions_df = make_df(spark, rows, "user_visit_action")
    string_df = actions_df.withColumnRenamed("action_date", "date")
    utc_timestamp = concat("action_time", lit("Z")).cast("timestamp")
    typed_df = string_df.withColumns(
        {"date": to_date("date"), "action_time": utc_timestamp}
    )
    imported_log = ImportedLog(
        ParquetTables(spark, write_tables(tmp_path, user_info=[{"user_id": 1}])), store
    )

    assert imported_log.add(
        "text", string_df.select(*reversed(string_df.columns))
    ) and imported_log.add("typed", typed_df)
    assert not imported_log.add("text", string_df)
    for invalid_df in (
        string_df.drop("page_id"),
        string_df.withColumn("page_id", col("page_id").cast("string")),
    ):
        with pytest.raises(SchemaMismatch, match="broken is refused.*page_id is"):
            imported_log.add("broken", invalid_df)

    assert collect_sorted_rows(imported_log.read()) == [
        (*row, name)
        for row in collect_sorted_rows(actions_df)
        for name in ("text", "typed")
    ]
    imported_log.publish_reports(
        ReportFolder(spark, f"{store}/reports"), '{"targetPageFlow": "1,2"}'
    )
    stdout = capsys.readouterr().out
    assert "Best categories" in stdout and "1->2" in stdout


def test_erasure_resumes_after_failure_and_is_idempotent(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "tables",
        user_info=[{"user_id": 7}, {"user_id": 8}],
        user_visit_action=[
            make_action(user_id=7),
            make_action(user_id=7),
            make_action(user_id=8),
        ],
        ads_log=[
            make_message(offset, line)
            for offset, line in enumerate(["x,,,7", "1,N,Ash,07,1", "7,7,7", None])
        ],
        stored_user_counter=[("7:day:1", 5), ("7", 1), ("77:day:7", 2)],
    )
    users_df = make_df(spark, [(7,), (7,)], "user_id bigint")
    original_replace_table = erasure.replace_table

    def fail_after_partial_write(df, path):
        if path == f"{data_dir}/ads_log.parquet":
            original_replace_table(df.limit(1), path)
            raise OSError("lost during the write")
        return original_replace_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(erasure, "replace_table", fail_after_partial_write)
        erasure.erase_users(users_df, data_dir, f"{tmp_path}/first")
    first_report, second_report = (
        collect_sorted_rows(
            erasure.erase_users(users_df, data_dir, f"{tmp_path}/{name}")
        )
        for name in ("first", "second")
    )

    expected_counts = {
        "ads_log": (3, 1),
        "banned_user": (0, 0),
        "stored_user_counter": (1, 2),
        "user_info": (1, 1),
    }
    expected_counts["user_visit_action"] = (1, 2)
    assert first_report == [
        (name, user_id, count)
        for name in expected_counts
        for user_id, count in zip((None, 7), expected_counts[name])
    ]
    assert second_report == [
        (name, user_id, 0 if user_id else count)
        for name, user_id, count in first_report
    ]
    assert collect_sorted_rows(
        ParquetTables(spark, data_dir).ad_messages.select("line")
    ) == [(None,), ("1,N,Ash,07,1",), ("7,7,7",)]
    assert spark.read.parquet(f"{tmp_path}/first/user_info/kept").isEmpty()
