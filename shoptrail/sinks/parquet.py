"""Idempotent Parquet sinks: reruns overwrite existing data instead of appending."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, sha2, when
from pyspark.sql.types import StructType

from shoptrail.sources.literals import literal_table
from shoptrail.workspace import Folder

_SNAPSHOT = "snapshot"
_DEFAULT_SNAPSHOT = "current"


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    return spark.read.schema(schema).parquet(
        *([path] if Folder(spark, path).exists() else [])
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` and read it back."""
    _overwrite(rows, path, partition_by, "static")
    return read_or_empty(rows.sparkSession, path, rows.schema).select(*rows.columns)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows``. Spark commits them once every task has succeeded."""
    _overwrite(rows, path, partition_by, "dynamic")


def repartition_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows for a partitioned write to limit small files and split large partitions across tasks."""
    return rows.hint("rebalance", *partition_by)


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
        *partition_by
    ).parquet(path)


class ReportTable:
    """A published report, stored as a single snapshot or as one snapshot per value of the string column ``by``.

    Each snapshot is a partition, so a failed write leaves the existing rows intact. The ``by`` column is also
    stored in the data files, because not every string is a valid directory name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._by = by

    def replace(self, rows: DataFrame, covering: Collection[str] = ()) -> None:
        """Overwrite the snapshots present in ``rows``, and truncate those in ``covering`` that receive no rows."""
        key_col = col(self._by) if self._by else lit(_DEFAULT_SNAPSHOT)
        covering = covering if self._by else [_DEFAULT_SNAPSHOT]
        rows = rows.withColumn(_SNAPSHOT, _folder_name(key_col))
        if not (covering and Folder(self._spark, self._path).exists()):
            overwrite_partitions(rows, self._path, [_SNAPSHOT])
            return
        observation = Observation()
        overwrite_partitions(
            rows.observe(observation, collect_set(key_col).alias("values")),
            self._path,
            [_SNAPSHOT],
        )
        self._empty(set(covering) - set(observation.get["values"]))

    def read(self) -> DataFrame:
        return read_or_empty(self._spark, self._path, self._schema).drop(_SNAPSHOT)

    def _empty(self, keys: Collection[str]) -> None:
        if not keys:
            return
        keys_df = literal_table(self._spark, [(key,) for key in keys], "value string")
        target_folders = {
            f"{_SNAPSHOT}={name}"
            for (name,) in keys_df.select(_folder_name(col("value"))).collect()
        }
        for folder in target_folders.intersection(
            Folder(self._spark, self._path).names()
        ):
            _overwrite(
                self._spark.read.schema(self._schema).parquet(),
                f"{self._path}/{folder}",
                (),
                "static",
            )


def _folder_name(value: Column) -> Column:
    """Return the value if it is a safe directory name on all file systems, otherwise its SHA-256 hash."""
    return when(value.rlike(r"\A[a-z0-9][a-z0-9._-]{0,59}\z"), value).otherwise(
        sha2(value, 256)
    )


class ReportFolder:
    """A directory of named reports: the file-based counterpart of `sinks.jdbc.Database`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def refresh(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the report ``name`` and read it back."""
        table = ReportTable(self._spark, f"{self._path}/{name}", rows.schema)
        table.replace(rows)
        return table.read()

    # Parquet files embed their schema, so overwriting the data also replaces the table definition.
    recreate = refresh
