"""JDBC sink for publishing reports to a relational database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from shoptrail.session import is_local_mode
from shoptrail.workspace import freeing_scratch, materialize, single_machine_root

URL_SETTING = "spark.shoptrail.jdbc.url"

# Maps the Spark types used in reports to standard SQL types.
SQL_TYPES = {
    "string": "VARCHAR(4000)",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
}
_ROW_NO = "staged_row_no"
_INSERT_BATCH_SIZE = 10_000


class Database:
    """A database whose report tables are replaced atomically.

    Executors load a staging table in parallel, using at most ``connections`` connections. A single database
    transaction then copies the rows into the report table, so any failure before the commit leaves the
    existing rows intact.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``, and ``sql_types`` overrides
    `SQL_TYPES`. Table names resolve against the connection's default schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        sql_types: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._connections = connections
        self._properties = {"batchsize": str(_INSERT_BATCH_SIZE), **(properties or {})}
        self._sql_types = {**SQL_TYPES, **(sql_types or {})}
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        # Sentinel for null strings in staging, since Spark cannot write a null VARCHAR to some databases.
        self._null_text = uuid.uuid4().hex

    @freeing_scratch()
    def refresh(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's rows, preserving its definition, indexes and grants. Create the table if missing."""
        with self._staged(df) as staged_source:
            prepare_sql = (
                f"DELETE FROM {name}" if self._exists(name) else self._create(name, df)
            )
            self.execute(prepare_sql, self._insert(name, df, staged_source))
        return self.read(name)

    @freeing_scratch()
    def recreate(self, name: str, df: DataFrame) -> DataFrame:
        """Drop the table and recreate it with the schema and rows of ``df``.

        Some databases, including MySQL, cannot roll back DROP TABLE, so it runs only after all rows are staged.
        """
        with self._staged(df) as staged_source:
            drop_statements = [f"DROP TABLE {name}"] if self._exists(name) else []
            self.execute(
                *drop_statements,
                self._create(name, df),
                self._insert(name, df, staged_source),
            )
        return self.read(name)

    def read(
        self, name: str, split_by: str | None = None, at: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, in parallel if ``at`` gives ascending partition bounds for the string column ``split_by``."""
        if not at:
            return self._spark.read.jdbc(self._url, name, properties=self._properties)
        column = self._dialect.quoteIdentifier(split_by)
        bounds = [self._dialect.compileValue(value) for value in at]
        predicates = [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *[
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ],
            f"{column} >= {bounds[-1]}",
        ]
        return self._spark.read.jdbc(
            self._url, name, predicates=predicates, properties=self._properties
        )

    def even_cuts(self, df: DataFrame, column: str) -> list[str]:
        """Compute partition bounds on ``column`` that split ``df`` into one range per connection."""
        partitioned_df = (
            df.select(column).dropna().repartitionByRange(self._connections, column)
        )
        partition_mins = (
            partitioned_df.groupBy(spark_partition_id()).agg(F.min(column)).collect()
        )
        # Keep only the prefix of lowercase letters and digits, which sort the same in every collation.
        return sorted({re.match("[0-9a-z]*", value)[0] for _, value in partition_mins})[
            1:
        ]

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table and yield a FROM clause that returns each row exactly once.

        A task that fails just after its commit is retried and inserts its rows twice. Row IDs, materialized
        to keep them stable, distinguish these retry duplicates from identical rows in the input.
        """
        indexed_df = materialize(df.withColumn(_ROW_NO, monotonically_increasing_id()))
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        self.execute(self._create(staging_table, indexed_df))
        try:
            writer = indexed_df.fillna(self._null_text).write.option(
                "numPartitions", self._connections
            )
            writer.jdbc(
                self._url, staging_table, mode="append", properties=self._properties
            )
            counts_match = self._count(staging_table) == indexed_df.count()
            yield (
                staging_table
                if counts_match
                else f"(SELECT DISTINCT * FROM {staging_table}) staged"
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _create(self, name: str, df: DataFrame) -> str:
        columns = [
            f"{self._dialect.quoteIdentifier(column)} {self._sql_types[dtype]}"
            for column, dtype in df.dtypes
        ]
        return f"CREATE TABLE {name} ({', '.join(columns)})"

    def _insert(self, name: str, df: DataFrame, source: str) -> str:
        dtypes = {self._dialect.quoteIdentifier(col): dtype for col, dtype in df.dtypes}
        select_exprs = [
            f"NULLIF({col}, '{self._null_text}')" if dtypes[col] == "string" else col
            for col in dtypes
        ]
        return f"INSERT INTO {name} ({', '.join(dtypes)}) SELECT {', '.join(select_exprs)} FROM {source}"

    def _count(self, name: str) -> int:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {name}"
            )
            result.next()
            return result.getLong(1)

    def _exists(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            case_variants = {name, name.upper(), name.lower()}
            namespace = connection.getCatalog(), connection.getSchema()
            return any(
                metadata.getTables(*namespace, variant, None).next()
                for variant in case_variants
            )

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a JDBC connection, rolling back uncommitted changes and closing it on exit."""
        properties = self._spark._jvm.java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        connection = self._spark._jvm.java.sql.DriverManager.getConnection(
            self._url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by `URL_SETTING`, falling back to a new embedded Derby database.

    An embedded database is visible to only one process, so the fallback requires local mode.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:{single_machine_root()}/reports-{uuid.uuid4().hex};create=true"
    return Database(spark, url, sql_types={"string": "VARCHAR(32672)"})
