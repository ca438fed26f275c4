"""Level-wise mining of frequent itemsets up to a maximum size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    element_at,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
)

from shoptrail.operators.joins import spread
from shoptrail.workspace import materialize

# Candidate generation for a large basket is split across tasks, each extending this many of its items.
_ITEMS_PER_TASK = 32
# Larger baskets use containment checks instead of subset enumeration, provided the result stays exact.
_GIANT_ITEMS = 1_000


def frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int, min_different: int = 1
) -> list[DataFrame]:
    """Return the itemsets (sorted ``items``) with ``basket_count >= min_count``, for each size from 1 to ``max_size``.

    ``baskets`` holds sorted, distinct ``items`` and a ``weight`` (duplicate count). An itemset is extended only by
    items that are frequent with its prefix (Zaki, "Scalable Algorithms for Association Mining", 2000),
    so a bulk order of rare products is cheap. FP-growth has no size limit and would enumerate every
    subset of a repeated bulk order. An itemset must also occur in at least ``min_different`` rows of ``baskets``.
    """
    indexed_baskets = materialize(
        baskets.select(
            monotonically_increasing_id().alias("basket"),
            "weight",
            F.slice("items", 1, 0).alias("prefix"),
            col("items").alias("tail"),
        )
    )
    oversized_ids = _select_oversized_baskets(
        indexed_baskets, min_count - 1, min_different - 1
    )
    singletons = indexed_baskets.select(
        "basket", "weight", "prefix", explode("tail").alias("item")
    )
    is_oversized = col("basket").isin(oversized_ids)
    candidates = singletons.filter(~is_oversized)
    levels = []
    while True:
        counts = _sum_counts(
            candidates.withColumns({"basket_count": col("weight"), "different": lit(1)})
        )
        if oversized_ids:
            counts = _add_oversized_basket_counts(
                counts, singletons.filter(is_oversized).drop("prefix")
            )
        is_frequent = (col("basket_count") >= min_count) & (
            col("different") >= min_different
        )
        frequent = materialize(counts.filter(is_frequent))
        levels.append(
            frequent.select(
                array_append("prefix", col("item")).alias("items"), "basket_count"
            )
        )
        if len(levels) == max_size:
            return levels
        candidates = extend_itemsets(
            candidates.join(frequent, ["prefix", "item"], "left_semi")
        )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("prefix", "item").agg(
        *[F.sum(name).alias(name) for name in ("basket_count", "different")]
    )


def _select_oversized_baskets(
    baskets: DataFrame, max_weight: int, max_rows: int
) -> list[int]:
    """Return the largest oversized baskets' IDs, capped by weight or count so they alone make no itemset frequent."""
    largest = (
        baskets.filter(size("tail") > _GIANT_ITEMS)
        .orderBy(size("tail").desc())
        .limit(max(max_weight, max_rows))
    )
    oversized_ids = []
    for basket_id, weight in largest.select("basket", "weight").collect():
        if weight <= max_weight or len(oversized_ids) < max_rows:
            oversized_ids.append(basket_id)
            max_weight -= weight
    return oversized_ids


def _add_oversized_basket_counts(
    counts: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Add support from the oversized baskets that contain each itemset to its counts."""
    oversized_counts = (
        counts.withColumn("member", explode(array_append("prefix", col("item"))))
        .join(basket_items.withColumnRenamed("item", "member"), "member")
        .groupBy("prefix", "item", "basket", "weight")
        .count()
        .filter(col("count") == size("prefix") + 1)
        .select(
            "prefix",
            "item",
            col("weight").alias("basket_count"),
            lit(1).alias("different"),
        )
    )
    return _sum_counts(counts.unionByName(oversized_counts))


def extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate itemsets one item larger by combining each pair of rows that differ only in their last ``item``.

    An itemset is stored as a sorted ``prefix`` plus an ``item``. All other columns are grouping keys and are preserved.
    """
    group_cols = itemsets.drop("prefix", "item").columns
    tails = itemsets.groupBy(*group_cols, "prefix").agg(
        sort_array(collect_list("item")).alias("tail")
    )
    max_pos, pos = size("tail") - 1, col("place")
    chunk_start = explode(sequence(lit(1), max_pos, lit(_ITEMS_PER_TASK)))
    return (
        spread(
            materialize(tails.filter(max_pos > 0)).withColumn("start", chunk_start),
            *group_cols,
            "prefix",
            "start",
        )
        .withColumn(
            "place",
            explode(
                sequence("start", least(col("start") + _ITEMS_PER_TASK - 1, max_pos))
            ),
        )
        .select(
            *group_cols,
            array_append("prefix", element_at("tail", pos)).alias("prefix"),
            F.slice("tail", pos + 1, size("tail")).alias("tail"),
        )
        .select(*group_cols, "prefix", explode("tail").alias("item"))
    )
