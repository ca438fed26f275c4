"""Incremental updates of daily category counts from action log deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shoptrail.analytics.categories import COUNTS_SCHEMA, category_counts
from shoptrail.functions.actions import event_day
from shoptrail.sinks.stores import BatchLog, CounterStore
from shoptrail.sources.literals import literal_table


def delivery_filters(cutoffs: Sequence[str]) -> list[Column]:
    """Build predicates that split the log before each ascending cutoff date. Null dates go in the first split."""
    date = col("action_date")
    range_filters = [
        (date >= start) & (date < end) for start, end in zip(cutoffs, cutoffs[1:])
    ]
    return [date.isNull() | (date < cutoffs[0]), *range_filters, date >= cutoffs[-1]]


def delivery_no(cutoffs: Sequence[str]) -> Column:
    """Return the zero-based index of the `delivery_filters` predicate that a row matches."""
    return coalesce(
        *[
            when(predicate, index)
            for index, predicate in enumerate(delivery_filters(cutoffs))
        ]
    )


class DailyCategoryCounts:
    """Category counts per event day, including late-arriving actions.

    A merge reads only its own delivery and writes only the affected days. The ledger entry is written last
    and commits the merge, so an interrupted or repeated merge has no visible effect.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self._counts = CounterStore(
            spark,
            f"{store}/counts",
            "event_day string, category_id string",
            COUNTS_SCHEMA,
        )
        self._ledger = BatchLog(spark, f"{store}/ledger", "delivery string")

    def merge(self, delivery_id: str, actions: DataFrame) -> bool:
        """Merge a delivery's actions unless it is already in the ledger. Return whether it was merged."""
        if (
            not self._ledger.read()
            .filter(col("delivery") == lit(delivery_id))
            .isEmpty()
        ):
            return False
        batch_id = self._ledger.batch_count()
        dated_actions = actions.withColumn("event_day", event_day()).filter(
            col("event_day").isNotNull()
        )
        self._counts.upsert(category_counts(dated_actions, ["event_day"]), batch_id)
        self._ledger.append(
            literal_table(self._spark, [(delivery_id,)], "delivery string"), batch_id
        )
        return True

    def read(self) -> DataFrame:
        return self._counts.read(before=self._ledger.batch_count())
