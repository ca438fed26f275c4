"""Batched execution of an analysis for every stored task."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame

from shoptrail.analytics.tasks import Tasks
from shoptrail.condition import Condition, InvalidCondition
from shoptrail.sinks.parquet import ReportTable

log = logging.getLogger(__name__)

# Conditions are inlined into the query plan, so this bounds its size. Each batch needs another scan of the log.
TASKS_PER_BATCH = 30


def iter_task_batches(
    task_table: DataFrame, per_pass: int = TASKS_PER_BATCH
) -> Iterator[Tasks]:
    """Yield the stored tasks in batches of up to ``per_pass``. An empty table yields one empty batch."""
    rows = task_table.select("task_id", "params").toLocalIterator()

    def next_batch() -> Tasks:
        return {
            task_id: _try_parse_condition(task_id, params)
            for task_id, params in islice(rows, per_pass)
        }

    yield next_batch()
    yield from iter(next_batch, {})


def _try_parse_condition(task_id: str, params: str | None) -> Condition | None:
    try:
        return Condition.from_json(params)
    except InvalidCondition as exc:
        log.warning("task %s is unusable: %s", task_id, exc)
        return None


def run_stored_tasks(
    task_table: DataFrame,
    analysis: Callable[[Tasks], DataFrame],
    path: str,
    per_pass: int = TASKS_PER_BATCH,
) -> DataFrame:
    """Write the result of ``analysis`` for each task and return the full table at ``path``.

    Only tasks in ``task_table`` are overwritten. If one now produces no rows, its previous rows are deleted.
    """
    for tasks in iter_task_batches(task_table, per_pass):
        results = analysis(tasks)
        report = ReportTable(
            task_table.sparkSession, path, results.schema, by="task_id"
        )
        report.replace(results, covering=tasks.keys())
    return report.read()
