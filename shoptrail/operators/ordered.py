"""Ordered window operators for keys with too many rows to sort in one task.

A standard window sends all rows of a key to one task. These operators take ``slice_by``, an expression that is
non-decreasing in the sort order, such as a timestamp truncated to the hour. They process each slice separately,
then combine the slices with a second window that reads only a few rows per slice.

Both steps branch from the same window over the same columns, so Spark scans and shuffles the
input once and reuses that shuffle for both branches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shoptrail.operators.joins import spread


def count_in_slices(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Aggregate to one row per ``key`` and ``order_by``, with its ``slice`` and ``weight`` (row count or total weight).

    Shares the shuffle that `with_neighbours` needs anyway when it is passed the ``slice`` column. A slice's rows stay
    co-located, so their key compresses well. The trade-off is that all duplicates of a row pass through one task.
    """
    total_weight = F.sum(weight_col) if weight_col else count("*")
    # If AQE coalesced these partitions by compressed size, they would hold too many rows.
    sliced = spread(rows.withColumn("slice", slice_by), *key, "slice")
    return sliced.groupBy(*key, "slice", *order_by).agg(total_weight.alias("weight"))


def with_neighbours(
    weighted_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    value_cols: Sequence[str],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add lag and lead columns for ``value_cols``, named ``previous_1_<col>``, ... and ``next_1_<col>``, ...

    ``weighted_df`` has one row per ``key`` and ``order_by``, whose ``weight`` is the number of identical rows it
    represents. Duplicates are each other's neighbours, so a row is returned once for each distinct set of
    neighbours among its duplicates, with ``weight`` split accordingly.

    Each value column forms its own sequence that skips nulls, so a single sort can serve several
    subsets of rows. Rows with a null key or slice have no neighbours.
    """
    max_offset = max(before, after)
    offsets = [*range(-1, -before - 1, -1), *range(1, after + 1)]
    neighbours = {
        _shifted_name(col, offset): (col, offset)
        for col in value_cols
        for offset in offsets
    }
    outermost = {
        _shifted_name(col, offset): (col, offset)
        for col in value_cols
        for offset in (-max_offset, max_offset)
    }
    keys_not_null = _all_not_null([*key, "slice"])
    slice_window = Window.partitionBy(*key, "slice").orderBy(*order_by, "copy_no")
    key_window = Window.partitionBy(*key, keys_not_null).orderBy(*order_by, "copy_no")

    rows = _expand_duplicates(
        _repartition_by_slice(weighted_df, key, slice_by), before, after
    ).withColumns(
        {
            name: _shifted(*neighbour).over(slice_window)
            for name, neighbour in (neighbours | outermost).items()
        }
    )
    is_boundary = reduce(
        or_,
        [
            F.col(col).isNotNull() & F.col(name).isNull()
            for name, (col, _) in outermost.items()
        ],
    )
    boundary_rows = rows.filter(is_boundary).withColumns(
        {
            name: coalesce(name, _shifted(*neighbour).over(key_window))
            for name, neighbour in neighbours.items()
        }
    )
    masked_cols = {
        name: when(keys_not_null & F.col(col).isNotNull(), F.col(name))
        for name, (col, _) in neighbours.items()
    }
    return (
        rows.filter(~is_boundary)
        .unionByName(boundary_rows)
        .withColumns(masked_cols)
        .select(*weighted_df.columns, *neighbours)
    )


def _repartition_by_slice(
    rows: DataFrame, key: Sequence[str], slice_by: Column
) -> DataFrame:
    """Repartition by key and slice explicitly, since a window would also accept upstream partitioning by key alone."""
    return rows.withColumn("slice", slice_by).repartition(*key, "slice")


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def _shifted_name(value_col: str, offset: int) -> str:
    return f"{'next' if offset > 0 else 'previous'}_{abs(offset)}_{value_col}"


def _shifted(value_col: str, offset: int) -> Column:
    return expr(
        f"{'lead' if offset > 0 else 'lag'}(`{value_col}`, {abs(offset)}) IGNORE NULLS"
    )


def _expand_duplicates(weighted_df: DataFrame, before: int, after: int) -> DataFrame:
    """Explode each row's first ``before`` and last ``after`` duplicates, keeping the rest as one weighted row."""
    weight = F.col("weight")
    max_copy_no = (least(weight, lit(before + after + 1)) - 1).cast("int")
    middle_weight = greatest(weight - before - after, lit(1))
    expanded = weighted_df.withColumn("copy_no", explode(sequence(lit(0), max_copy_no)))
    return expanded.withColumn(
        "weight", when(F.col("copy_no") == before, middle_weight).otherwise(1)
    )


def running_total(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per non-null key, up to and including the current row."""
    partial_sums = _cumulative_aggregate(rows, key, order_by, slice_by, F.sum, value)
    return partial_sums.select(
        *rows.columns, (F.col("so_far") + zeroifnull("carried")).alias(output_col)
    )


def with_latest_event(
    rows: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    slice_by: Column,
    inclusive: bool = True,
) -> DataFrame:
    """As-of join: add an ``event`` struct with the non-null key's latest event up to the row's time, or null.

    ``events`` has one row per key and time; the struct holds its time and other non-key columns. Events at
    exactly the row's time match only if ``inclusive`` is true.
    """
    payload_cols = [name for name in events.columns if name not in (*key, time_col)]
    event_structs = events.select(
        *key, time_col, struct(time_col, *payload_cols).alias("event")
    )
    is_left_row = F.col("event").isNull()
    forward_filled = _cumulative_aggregate(
        rows.unionByName(event_structs, allowMissingColumns=True),
        key,
        [time_col, is_left_row if inclusive else ~is_left_row],
        slice_by,
        lambda event: last(event, ignorenulls=True),
        F.col("event"),
    )
    return forward_filled.filter(is_left_row).select(
        *rows.columns, coalesce("so_far", "carried").alias("event")
    )


def _cumulative_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    slice_by: Column,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add ``so_far``, the running aggregate within the slice, and ``carried``, the aggregate of all earlier slices."""
    partition_cols = [*key, "slice"]
    # Break ties on all columns to make the order deterministic and prevent column pruning in either branch.
    slice_window = Window.partitionBy(*partition_cols).orderBy(*order_by, *rows.columns)
    prior_slices_window = (
        Window.partitionBy(*key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs = (
        _repartition_by_slice(rows, key, slice_by)
        .filter(_all_not_null(partition_cols))
        .select(
            "*",
            agg_func(value)
            .over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("so_far"),
            lead("slice").over(slice_window).isNull().alias("is_last"),
        )
    )
    prior_aggs = partial_aggs.filter("is_last").select(
        *partition_cols,
        agg_func(F.col("so_far")).over(prior_slices_window).alias("carried"),
    )
    return partial_aggs.join(
        prior_aggs.filter(F.col("carried").isNotNull()), partition_cols, "left"
    )
