"""Tests for batch job outputs, focusing on idempotency and failure handling."""

import os
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shoptrail.analytics import tasks
from shoptrail.plans import exports, log_upkeep
from shoptrail.plans.deliveries import DailyCategoryCounts
from shoptrail.plans.stored_tasks import run_stored_tasks
from shoptrail.plans.warehouse import (
    WAREHOUSE_TABLES,
    load_warehouse,
    register_area_views,
)
from shoptrail.queries.tasks import ALL_TASKS_CATEGORY_TOP10_SQL
from shoptrail.sinks.stores import BatchLog
from shoptrail.sources.schemas import SchemaMismatch
from shoptrail.sources.tables import ParquetTables
from tests.support import (
    make_action,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def tables(spark, odd_shop):
    return ParquetTables(spark, odd_shop)


@pytest.mark.parametrize("own_location", [False, True])
def test_warehouse_tables_match_source_files(spark, tables, store, own_location):
    database = f"loaded_{own_location}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.user_info")
    for _ in range(2):
        warehouse = load_warehouse(tables, database, store if own_location else None)
    for name in WAREHOUSE_TABLES:
        assert collect_sorted_rows(warehouse.table(name)) == collect_sorted_rows(
            tables.table(name)
        )
    with pytest.raises(SchemaMismatch, match="no table task_condition"):
        warehouse.table("task_condition")


def test_schema_mismatch_aborts_load_before_any_overwrite(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"city_id": ["1"], "area": ["N"]}), f"{input_dir}/city_info.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="city_id is string, not bigint; city_name is missing"
    ):
        load_warehouse(ParquetTables(spark, input_dir), "untouched")
    assert not spark.catalog.databaseExists("untouched")


def test_area_views_have_consistent_click_totals(spark, tables):
    register_area_views(tables)
    totals = spark.sql("""SELECT count(*) FROM located_clicks
        UNION SELECT sum(click_count) FROM area_product_clicks
        UNION SELECT sum(click_count) FROM area_product_ranks""")
    assert totals.count() == 1


def test_validation_writes_every_row_once_and_unchanged(spark, tables, store):
    for _ in range(2):
        log_upkeep.validate_actions(tables, store)
    reader = spark.read.schema(tables.actions.schema)
    columns = tables.actions.columns
    output_df = reader.parquet(f"{store}/valid").unionByName(
        reader.parquet(f"{store}/quarantine")
    )
    assert collect_sorted_rows(output_df.select(columns)) == collect_sorted_rows(
        tables.actions
    )
    assert "action_date=2024-01-20" in os.listdir(f"{store}/valid")


def test_compaction_deduplicates_and_partitions_by_event_day(spark, tables, store):
    for _ in range(2):
        log_upkeep.compact_actions(tables, store)
    table_path = f"{store}/compacted"
    assert collect_sorted_rows(
        spark.read.parquet(table_path).drop("event_day")
    ) == collect_sorted_rows(tables.actions.distinct())
    assert {"event_day=2024-01-20", "event_day=__HIVE_DEFAULT_PARTITION__"} <= set(
        os.listdir(table_path)
    )


def test_exports_all_actions_of_sampled_sessions(spark, tables, store):
    sample = exports.export_session_sample(tables, store)
    is_sampled = col("session_id").isin([row.session_id for row in sample.collect()])
    assert collect_sorted_rows(
        spark.read.parquet(f"{store}/actions")
    ) == collect_sorted_rows(tables.actions.filter(is_sampled))


def test_ranking_rebuild_preserves_other_days_and_quarantines_malformed_keys(
    spark, tmp_path, store
):
    first_input = write_tables(
        tmp_path / "first", stored_city_counter=[("d1:N:Ash:1", 1), ("d2:N:Ash:1", 1)]
    )
    second_input = write_tables(
        tmp_path / "second", stored_city_counter=[("d2:S:Ash:2", 5), ("d2:S:A:sh:2", 9)]
    )
    exports.rebuild_daily_rankings(ParquetTables(spark, first_input), store)
    rankings = exports.rebuild_daily_rankings(ParquetTables(spark, second_input), store)
    assert collect_sorted_rows(rankings) == [
        ("d1", 1, '{"N":[{"1":1}]}'),
        ("d2", 1, '{"S":[{"2":5}]}'),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{store}/malformed_keys")) == [
        ("d2:S:A:sh:2", 9)
    ]


def test_weekly_estimates_merge_sketches_of_days_no_longer_in_input(
    spark, tmp_path, store
):
    for day in ("2024-01-09", "2024-01-14"):
        rows = [
            make_action("", f"{day} 10:00:00"),
            make_action(day, f"{day} 11:00:00"),
            make_action(None, f"{day} 12:00:00"),
        ]
        input_dir = write_tables(tmp_path / day, user_visit_action=rows)
        estimates = exports.update_visitor_sketches(
            ParquetTables(spark, input_dir), store
        )
    assert collect_sorted_rows(estimates.filter("span = 'week'")) == [
        ("week", "2024-01-08", 6, 1, 3)
    ]


def test_tasks_run_in_batches_and_overwrite_only_their_own_results(
    spark, tables, odd_shop, store
):
    analysis = partial(tasks.category_leaders, tables.actions, tables.users)
    expected = connect_duckdb(odd_shop).execute(ALL_TASKS_CATEGORY_TOP10_SQL).fetchall()
    assert_same_rows(
        run_stored_tasks(tables.tasks, analysis, store, per_pass=5), expected
    )

    no_match_task_df = make_df(
        spark, [("everything", '{"startAge": 500}')], "task_condition"
    )
    assert_same_rows(
        run_stored_tasks(no_match_task_df, analysis, store),
        [row for row in expected if row[0] != "everything"],
    )


class TestDeliveries:
    @staticmethod
    def clicks_on(spark, *days):
        rows = [
            make_action(action_time=f"2024-01-{day} 10:00:00", click_category_id=1)
            for day in days
        ]
        return make_df(spark, rows, "user_visit_action")

    def test_merge_adds_late_rows_to_event_day_and_is_idempotent(self, spark, store):
        assert DailyCategoryCounts(spark, store).merge(
            "first", self.clicks_on(spark, 10, 11)
        )
        assert DailyCategoryCounts(spark, store).merge(
            "second", self.clicks_on(spark, 11, 12)
        )
        assert not DailyCategoryCounts(spark, store).merge(
            "first", self.clicks_on(spark, 10, 11)
        )
        counts = (
            DailyCategoryCounts(spark, store).read().select("event_day", "click_count")
        )
        assert collect_sorted_rows(counts) == [
            ("2024-01-10", 1),
            ("2024-01-11", 2),
            ("2024-01-12", 1),
        ]

    def test_merge_is_not_committed_when_ledger_write_fails(
        self, spark, store, monkeypatch
    ):
        counts = DailyCategoryCounts(spark, store)
        with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
            patcher.setattr(BatchLog, "append", lambda *args: 1 / 0)
            counts.merge("first", self.clicks_on(spark, 10))
        assert collect_sorted_rows(counts.read()) == []
        counts.merge("second", self.clicks_on(spark, 11))
        counts.merge("first", self.clicks_on(spark, 10))
        assert collect_sorted_rows(
            counts.read().select("event_day", "click_count")
        ) == [("2024-01-10", 1), ("2024-01-11", 1)]
