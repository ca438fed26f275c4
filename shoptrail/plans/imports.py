"""Ingestion of action log deliveries in any schema that `sources.schemas.bind_schema` accepts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoptrail.plans.reports import Destination, ReportRun
from shoptrail.sinks.stores import BatchLog
from shoptrail.sources.literals import literal_table
from shoptrail.sources.schemas import ACTION_LOG, SCHEMAS, SchemaMismatch, bind_schema
from shoptrail.sources.tables import Tables
from shoptrail.workspace import run_concurrently


class ImportedLog(Tables):
    """Table source that reads the imported action log from ``store`` and all other tables from ``master_data``.

    The ledger entry is written last and commits the import, so an interrupted or repeated import has no visible effect.
    """

    def __init__(self, master_data: Tables, store: str):
        super().__init__(master_data.spark)
        self._master_data = master_data
        self._log = BatchLog(
            self.spark,
            f"{store}/actions",
            f"{SCHEMAS[ACTION_LOG].toDDL()}, delivery string",
        )
        self._ledger = BatchLog(self.spark, f"{store}/ledger", "delivery string")

    def add(self, delivery_id: str, actions: DataFrame) -> bool:
        """Import a delivery unless it is already in the ledger. Return whether it was imported.

        Raises `SchemaMismatch` before writing anything if a column is missing or has the wrong type.
        """
        try:
            conformed_actions = bind_schema(actions, ACTION_LOG)
        except SchemaMismatch as exc:
            raise SchemaMismatch(
                f"the delivery {delivery_id} is refused: {exc}"
            ) from None
        if (
            not self._ledger.read()
            .filter(col("delivery") == lit(delivery_id))
            .isEmpty()
        ):
            return False
        batch_id = self._ledger.batch_count()
        self._log.append(
            conformed_actions.withColumn("delivery", lit(delivery_id)), batch_id
        )
        self._ledger.append(
            literal_table(self.spark, [(delivery_id,)], "delivery string"), batch_id
        )
        return True

    def read(self) -> DataFrame:
        """Return all committed actions, each with its ``delivery`` ID."""
        return (
            self._log.read_numbered()
            .filter(col("batch") < self._ledger.batch_count())
            .drop("batch")
        )

    def table(self, name: str) -> DataFrame:
        return (
            self.read().drop("delivery")
            if name == ACTION_LOG
            else self._master_data.table(name)
        )

    def publish_reports(
        self, destination: Destination, condition_json: str, task_id: str | None = None
    ) -> None:
        """Publish and print the category and conversion reports for all imported data."""
        run = ReportRun.for_condition(self, destination, condition_json, task_id)
        run_concurrently(
            self.spark,
            lambda: run.publish_top_categories(printed=True),
            lambda: run.publish_page_conversion(printed=True),
        )
