"""Read the shop's input tables from a Parquet directory or a catalog database."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.sources.ad_lines import parse_clicks
from shoptrail.sources.schemas import SchemaMismatch, bind_schema
from shoptrail.sources.streams import BACKLOG_BYTES_PER_BATCH, file_stream
from shoptrail.workspace import Folder, run_concurrently


class Tables(ABC):
    """Provides access to the input tables by logical name, independent of the storage backend."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return table ``name`` with its declared schema. Raise `SchemaMismatch` if it is missing or incompatible."""

    def check(self, *names: str) -> None:
        """Validate the tables up front, so that `SchemaMismatch` is raised before a job writes anything."""
        run_concurrently(self.spark, *[partial(self.table, name) for name in names])

    @property
    def actions(self) -> DataFrame:
        return self.table("user_visit_action")

    @property
    def users(self) -> DataFrame:
        return self.table("user_info")

    @property
    def products(self) -> DataFrame:
        return self.table("product_info")

    @property
    def cities(self) -> DataFrame:
        return self.table("city_info")

    @property
    def tasks(self) -> DataFrame:
        return self.table("task_condition")

    @property
    def ad_messages(self) -> DataFrame:
        return self.table("ads_log")

    @property
    def ad_clicks(self) -> DataFrame:
        return parse_clicks(self.ad_messages)

    @property
    def banned_users(self) -> DataFrame:
        return self.table("banned_user")

    @property
    def user_counters(self) -> DataFrame:
        return self.table("stored_user_counter")

    @property
    def city_counters(self) -> DataFrame:
        return self.table("stored_city_counter")


class ParquetTables(Tables):
    """Tables stored at ``<folder>/<name>.parquet``, each a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self._stored_schemas: dict[str, StructType] = {}

    def table(self, name: str) -> DataFrame:
        raw_df = self.spark.read.schema(self._stored_schema(name)).parquet(
            f"{self.folder}/{name}.parquet"
        )
        return bind_schema(raw_df, name)

    def stream(
        self, name: str, bytes_per_batch: int = BACKLOG_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table's files in place as a stream."""
        # Use a glob pattern, because the file source accepts a single file only in that form.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return bind_schema(
            file_stream(
                self.spark, pattern, self._stored_schema(name), bytes_per_batch
            ),
            name,
        )

    def _stored_schema(self, name: str) -> StructType:
        if name not in self._stored_schemas:
            if not Folder(self.spark, f"{self.folder}/{name}.parquet").exists():
                raise SchemaMismatch(f"the folder {self.folder} has no table {name}")
            self._stored_schemas[name] = self.spark.read.parquet(
                f"{self.folder}/{name}.parquet"
            ).schema
        return self._stored_schemas[name]


class CatalogTables(Tables):
    """Tables in a catalog database, such as one populated by `plans.warehouse.load_warehouse`."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def table(self, name: str) -> DataFrame:
        identifier = quote_identifier(self.database, name)
        if not self.spark.catalog.tableExists(identifier):
            raise SchemaMismatch(f"the database {self.database} has no table {name}")
        return bind_schema(self.spark.table(identifier), name)


def quote_identifier(*parts: str) -> str:
    """Build a catalog identifier with each part escaped and backtick-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
