"""Top-k and ranking operators that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from shoptrail.operators.joins import null_safe_join
from shoptrail.operators.ordered import running_total
from shoptrail.workspace import materialize

# monotonically_increasing_id stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, per group or overall, numbered from 1 in ``ranks``.

    Spark applies the limit before the shuffle, so each group shuffles at most ``k`` rows per partition.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(k)
    return _filter_by_rank(
        df, row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)), k
    )


def top_k_with_ties(
    df: DataFrame, k: int, order_by: Sequence[Column | str], partition_by: Sequence[str]
) -> DataFrame:
    """Like `top_k`, but tied rows share a rank and leave gaps, so a group can return more than ``k`` rows."""
    return _filter_by_rank(
        df, F.rank().over(Window.partitionBy(*partition_by).orderBy(*order_by)), k
    )


def _filter_by_rank(df: DataFrame, rank: Column, k: int) -> DataFrame:
    # Filter on the rank before casting it, otherwise Spark cannot push the limit down.
    ranks = col("ranks")
    return (
        df.withColumn("ranks", rank)
        .filter(ranks <= k)
        .withColumn("ranks", ranks.cast("long"))
    )


def rank_by_count(
    df: DataFrame, count_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """Add ``ranks`` (1 plus the number of rows in the group with a greater ``count_col``) and ``group_total``.

    Only distinct counts are sorted, and counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    group_window = Window.partitionBy(*partition_by)
    preceding_window = group_window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_ranks = (
        df.groupBy(*partition_by, count_col)
        .agg(count("*").alias("tied"))
        .select(
            *partition_by,
            count_col,
            (coalesce(F.sum("tied").over(preceding_window), lit(0)) + 1).alias("ranks"),
            F.sum(col("tied") * col(count_col)).over(group_window).alias("group_total"),
        )
    )
    return null_safe_join(df, count_ranks, [*partition_by, count_col])


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 by ``order_by``, using a distributed sort instead of an unpartitioned window."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("position", monotonically_increasing_id())
    )
    partition_id = shiftright("position", _ROW_BITS)
    return running_total(
        sorted_df, [], ["position"], partition_id, lit(1), output_col
    ).drop("position")
