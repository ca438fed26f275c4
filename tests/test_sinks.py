import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat, lit, raise_error, when

from shoptrail.sinks.console import print_report
from shoptrail.sinks.jdbc import get_configured_database
from shoptrail.sinks.parquet import ReportFolder, ReportTable
from shoptrail.sinks.stores import BatchLog, CounterStore, LatestValueStore
from tests.support import assert_same_rows, make_df, collect_sorted_rows

SCHEMA = "name string, amount bigint"


def table(spark, *rows):
    return make_df(spark, rows, SCHEMA)


def make_failing_df(spark):
    amount = when(col("id") < 7, col("id")).otherwise(raise_error("broken row"))
    return spark.range(8, numPartitions=4).select(
        lit("new").alias("name"), amount.alias("amount")
    )


@pytest.fixture(params=["folder", "database"])
def destination(request, spark, store):
    return (
        ReportFolder(spark, store)
        if request.param == "folder"
        else get_configured_database(spark)
    )


@pytest.mark.parametrize("mode", ["refresh", "recreate"])
class TestReportDestinations:
    def test_write_overwrites_existing_rows(self, spark, destination, mode):
        rows = [
            ("a", 1),
            ("a", 1),
            ("A", 2),
            ("a ", 3),
            ("", None),
            (None, 4),
            ("其他", 5),
        ]
        getattr(destination, mode)("report", table(spark, ("old", 0)))
        assert_same_rows(
            getattr(destination, mode)("report", table(spark, *rows)), rows
        )

    def test_empty_write_clears_report(self, spark, destination, mode):
        getattr(destination, mode)("report", table(spark, ("old", 0)))
        assert (
            collect_sorted_rows(getattr(destination, mode)("report", table(spark)))
            == []
        )

    def test_failed_write_preserves_existing_rows(self, spark, destination, mode):
        stored_df = getattr(destination, mode)("report", table(spark, ("old", 0)))
        with pytest.raises(Exception, match="broken row"):
            getattr(destination, mode)("report", make_failing_df(spark))
        assert collect_sorted_rows(stored_df) == [("old", 0)]


def test_refresh_preserves_table_definition_and_recreate_replaces_it(spark):
    database = get_configured_database(spark)
    database.execute(
        'CREATE TABLE report ("name" VARCHAR(9), "amount" BIGINT CHECK ("amount" > 0))'
    )
    database.refresh("report", table(spark, ("old", 1)))
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.refresh("report", table(spark, ("new", 1), ("new", -1)))
    assert collect_sorted_rows(database.read("report")) == [("old", 1)]
    assert collect_sorted_rows(
        database.recreate("report", table(spark, ("new", -1)))
    ) == [("new", -1)]
    assert collect_sorted_rows(
        database.read("(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t")
    ) == [("REPORT",)]


def test_task_retries_do_not_duplicate_database_rows(spark, monkeypatch):
    write = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args, **kwargs: [write(*args, **kwargs) for _ in range(2)],
    )
    rows = [("a", 1), ("a", 1), ("a ", 1)]
    assert_same_rows(
        get_configured_database(spark).refresh("report", table(spark, *rows)), rows
    )


def test_partitioned_jdbc_read_returns_each_row_once(spark):
    database = get_configured_database(spark)
    rows = [(name, 1) for name in (None, "", "a", "b", "b ", "it's", "z")]
    database.refresh("report", table(spark, *rows))
    assert_same_rows(database.read("report", split_by="name", at=["b", "it's"]), rows)


def test_replace_overwrites_only_specified_snapshots(spark, store):
    report = ReportTable(spark, store, SCHEMA, by="name")
    edge_case_rows = [("", 1), ("A/b=c", 1), ("x" * 500, 1), (None, 1)]
    report.replace(
        table(spark, ("a", 1), ("b", 1), ("c", 1), ("C", 1), *edge_case_rows)
    )
    report.replace(table(spark, ("a", 2)), covering=["a", "b", "C", "never stored"])
    assert_same_rows(report.read(), [("a", 2), ("c", 1), *edge_case_rows])


def test_batch_log_append_is_idempotent_and_atomic(spark, store):
    log = BatchLog(spark, store, SCHEMA)
    for batch_id in (0, 1, 1):
        log.append(table(spark, ("a", batch_id)), batch_id)
    with pytest.raises(Exception, match="broken row"):
        log.append(make_failing_df(spark), 2)
    assert collect_sorted_rows(log.read()) == [("a", 0), ("a", 1)]


def test_upsert_replaces_only_matching_keys(spark, store):
    keyed_store = LatestValueStore(spark, store, "name string", "amount bigint")
    keyed_store.upsert(table(spark, ("a", 5), ("b", 5), (None, 5)), 0)
    keyed_store.upsert(table(spark, ("a", None), (None, 1), ("c", 1)), 1)
    assert collect_sorted_rows(keyed_store.read()) == [
        (None, 1),
        ("a", None),
        ("b", 5),
        ("c", 1),
    ]
    assert collect_sorted_rows(keyed_store.read(before=1)) == [
        (None, 5),
        ("a", 5),
        ("b", 5),
    ]


def test_store_is_seeded_only_once(spark, store):
    counters = CounterStore(spark, store, "name string", "amount bigint")
    counters.seed(table(spark, ("a", 10)))
    counters.upsert(table(spark, ("a", 1)), 0)
    counters.seed(table(spark, ("a", 99)))
    assert collect_sorted_rows(counters.read()) == [("a", 11)]


def test_stores_reject_writes_after_checkpoint_reset(spark, store):
    counters = CounterStore(spark, store, "name string", "amount bigint")
    log = BatchLog(spark, f"{store}-log", SCHEMA)
    for write in (counters.upsert, log.append):
        for batch_id in (0, 1):
            write(table(spark, ("a", 1)), batch_id)
        with pytest.raises(ValueError, match="another checkpoint"):
            write(table(spark, ("a", 1)), 0)


@pytest.mark.parametrize(
    ("kind", "expected"), [(CounterStore, (45, 36)), (LatestValueStore, (9, 8))]
)
def test_compaction_preserves_values_and_limits_directory_count(
    spark, store, kind, expected
):
    keyed_store = kind(spark, store, "name string", "amount bigint", merge_every=2)
    keyed_store.seed(table(spark, ("seeded", 1)))
    for batch_id in [*range(9), 8, 9]:
        keyed_store.upsert(table(spark, ("a", batch_id)), batch_id)
        keyed_store.wait_for_folding()
    assert collect_sorted_rows(keyed_store.read()) == [
        ("a", expected[0]),
        ("seeded", 1),
    ]
    assert collect_sorted_rows(keyed_store.read(before=9)) == [
        ("a", expected[1]),
        ("seeded", 1),
    ]
    assert len(os.listdir(store)) <= 5


def test_compaction_preserves_directories_from_previous_runs(spark, store):
    def open_store():
        return CounterStore(spark, store, "name string", "amount bigint", merge_every=2)

    open_store().upsert(table(spark, ("a", 1)), 0)
    existing_dirs = set(os.listdir(store))
    counters = open_store()
    for batch_id in range(5):
        counters.upsert(table(spark, ("a", 1)), batch_id)
        counters.wait_for_folding()
    assert existing_dirs <= set(os.listdir(store))
    assert collect_sorted_rows(counters.read()) == [("a", 5)]


def test_console_does_not_truncate_cells(spark, capsys):
    print_report("Title", table(spark, ("x" * 300, 1)))
    assert "x" * 300 in capsys.readouterr().out


def test_console_prints_all_rows_of_long_report(spark, capsys):
    print_report(
        "Title", spark.range(1_500).select(concat(lit("tied-"), "id").alias("name"))
    )
    assert {line for line in capsys.readouterr().out.split() if "-" in line} == {
        f"tied-{i}" for i in range(1_500)
    }


def test_follow_reflects_upserts_deletes_and_rollbacks(spark, store):
    keyed_store = LatestValueStore(spark, store, "name string", "amount bigint")
    live_df = keyed_store.follow()
    keyed_store.upsert(table(spark, ("a", 1), ("b", 1)), 0)
    keyed_store.upsert(table(spark, ("a", 2), ("b", 2)), 1, remove=col("name") == "b")
    assert (
        collect_sorted_rows(live_df.select("*"))
        == collect_sorted_rows(keyed_store.read())
        == [("a", 2)]
    )
    keyed_store.retract(1)
    assert collect_sorted_rows(live_df.select("*")) == [("a", 1), ("b", 1)]
