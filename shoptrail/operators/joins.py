"""Equi-joins for data with heavily skewed join keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Minimum fraction of rows for a key to count as hot, so there are at most 1,000 hot keys.
HOT_SHARE = 0.001
TILE_ROWS = 512
ROWS_PER_PARTITION = 500_000
_SAMPLED_SHARE = 0.01
_MIN_SAMPLED_ROWS = 10
# Salts hash to arbitrary partitions, so a key needs several salts for each partition it should fill.
_SALTS_PER_PARTITION = 8


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join raw log rows to a stored lookup table with one row per ``key``. Supports inner, left, semi and anti joins.

    The table is broadcast if it fits Spark's broadcast threshold. Otherwise, hot keys are detected by sampling and
    salted in proportion to their frequency. Adaptive query execution (AQE) is not enough here: it measures skew in
    compressed bytes, and duplicate rows compress to almost nothing. Filter ``rows`` first, as Spark cannot push
    predicates below the salt column. If the rows can be pre-aggregated, do that and use `lookup_join`.
    """
    keys = _hashable_keys(rows, lookup_df, key)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    num_salts = _salt_counts(rows, xxhash64(*keys))
    # The input partition ID separates duplicate rows and, unlike a random salt, is stable across task retries.
    rows = rows.withColumn("salt", pmod(spark_partition_id(), num_salts))
    lookup_df = lookup_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return rows.join(lookup_df, [*keys, "salt"], how).drop("salt")


def _salt_counts(rows: DataFrame, key_hash: Column) -> Column:
    sample_counts = rows.sample(_SAMPLED_SHARE, seed=0).groupBy(key_hash).count()
    key_shares = sample_counts.withColumn(
        "share", col("count") / sample_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = key_shares.filter(
        (col("share") >= HOT_SHARE) & (col("count") >= _MIN_SAMPLED_ROWS)
    ).collect()
    total_salts = shuffle_partitions(rows) * _SALTS_PER_PARTITION
    # Round salt counts up to powers of two, so each row is checked against a few sets instead of up to 1,000 keys.
    hashes_by_count = defaultdict(list)
    for hash_value, _, share in hot_keys:
        hashes_by_count[2 ** int(share * total_salts).bit_length()].append(hash_value)
    return coalesce(
        *[
            when(key_hash.isin(hashes), count)
            for count, hashes in hashes_by_count.items()
        ],
        lit(1),
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(table: DataFrame) -> int:
    """Return a partition count for a stored table that uses all cores and bounds the rows per task."""
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        -(-table.count() // ROWS_PER_PARTITION),
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for the table is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def with_membership(
    rows: DataFrame, members: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` flagging rows whose ``key`` is in ``members``, which must have unique keys."""
    flagged = skew_join(rows, members.select(key, lit(True).alias(name)), key, "left")
    return flagged.select(*rows.columns, col(name).isNotNull().alias(name))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join deduplicated rows to an aggregate with one row per ``key``, allowing AQE to split skewed partitions.

    AQE only does so if both sides come directly from a shuffle and no downstream step relies on the
    join's partitioning. Aggregating by the join key, before or after the join, breaks that. Adding a
    hash of the key to the join keys gives the join its own partitioning.
    """
    keys = _hashable_keys(rows, lookup_df, key)
    rows, lookup_df = (
        side.withColumn("key_hash", F.hash(*keys)) for side in (rows, lookup_df)
    )
    return rows.join(lookup_df, [*keys, "key_hash"], how).drop("key_hash")


def _hashable_keys(
    left: DataFrame, right: DataFrame, key: str | Sequence[str]
) -> list[str]:
    keys = [key] if isinstance(key, str) else list(key)
    if any(
        left.schema[name].simpleString() != right.schema[name].simpleString()
        for name in keys
    ):
        raise TypeError(
            f"{keys} must have the same types on both sides, or equal keys would hash differently"
        )
    return keys


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left joins."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def spread(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step with high fan-out.

    The explicit partition count stops AQE from coalescing partitions that are small only until the fan-out.
    """
    return rows.repartition(shuffle_partitions(rows), *by)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size: str,
    split_by: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many join on ``key``, distributing each hot key across multiple tasks.

    Both sides need the ``size`` column, an upper bound on the key's row count. A key's left rows are hashed by
    ``split_by`` into tiles of about ``tile_rows`` rows, and its right rows are replicated to every tile.
    """
    num_tiles = ceil(col(size) / tile_rows)
    left = left.withColumn("tile", pmod(xxhash64(split_by), num_tiles)).drop(size)
    right = right.withColumn("tile", explode(sequence(lit(0), num_tiles - 1))).drop(
        size
    )
    return (
        spread(left, key, "tile")
        .join(spread(right, key, "tile"), [key, "tile"])
        .drop("tile")
    )
