"""Helpers for building small test tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.streams import file_stream

ACTION_DEFAULTS = {
    "user_id": 1,
    "page_id": 1,
    "click_category_id": -1,
    "click_product_id": -1,
    "city_id": 1,
}


def make_action(session_id="s", action_time="2024-01-10 10:00:00", **fields):
    action_date = action_time and action_time[:10]
    return {
        **ACTION_DEFAULTS,
        "session_id": session_id,
        "action_time": action_time,
        "action_date": action_date,
        **fields,
    }


def make_message(msg_id, line, batch_no=0):
    return (msg_id, batch_no, datetime(2024, 1, 22, tzinfo=timezone.utc), line)


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Missing fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame from rows. ``schema`` is an input table name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, struct), struct)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


class Inbox:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, table_name):
        self._folder = Path(folder)
        self._schema = SCHEMAS[table_name]
        self._folder.mkdir()
        self.stream = file_stream(spark, str(folder), self._schema)

    def deliver(self, rows):
        staging_path = self._folder / f"_{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(rows, self._schema), staging_path)
        staging_path.rename(self._folder / staging_path.name[1:])


def connect_duckdb(folder):
    """Open a DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


@contextmanager
def work_done(spark):
    """Capture metrics for the Spark jobs run inside the ``with`` block.

    The yielded dict is populated on exit with input (``read``) and shuffle write (``shuffled``) record counts.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = {}

    def get_latest_stage_id():
        spark.range(1).count()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    baseline_stage_id = get_latest_stage_id()
    yield metrics
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(baseline_stage_id + 1, get_latest_stage_id())
    ]
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)


def collect_sorted_rows(df):
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(df, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
