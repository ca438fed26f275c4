"""Exact set similarity and overlap joins that avoid comparing every pair of sets with a common element.

Small sets are joined on multi-element signatures, so a single coincidental match produces no row. Large sets have
too many such combinations and are joined on single elements. Prefix filtering (Chaudhuri et al., "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006) excludes the most frequent elements from candidate generation.
The input has one row per distinct (``owner``, ``element``) pair.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.itemsets import extend_itemsets
from shoptrail.operators.joins import lookup_join, tiled_join
from shoptrail.operators.ordered import running_total
from shoptrail.operators.ranking import top_k
from shoptrail.workspace import materialize

# Sets above this size are sorted across multiple tasks.
_ELEMENTS_PER_TASK = 50_000
# The number of rare elements that two sets must share to be compared in full.
_PREFIX_MATCHES = 2
_SMALL_SET = 48


def find_similar_sets(
    memberships: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` whose Jaccard ``similarity`` is at least ``min_similarity``.

    Sets with fewer than ``min_size`` elements are ignored. ``shared`` is the size of the intersection.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")

    def required_overlap(size: Column, other_size: Column) -> Column:
        return ceil(
            (size + other_size) * (min_similarity / (1 + min_similarity)) - 1e-6
        )

    def in_prefix(rank_col: str, size: Column, overlap: Column) -> Column:
        return col(rank_col) <= size - overlap + _PREFIX_MATCHES

    ranked = materialize(_rank_by_rarity(materialize(memberships), min_size))
    size = col("size")
    other_size = col("other_size")
    min_overlap = required_overlap(size, greatest(lit(min_size), size * min_similarity))
    is_small = size <= _SMALL_SET
    is_tiny = min_overlap < _PREFIX_MATCHES
    can_match_large = size > _SMALL_SET * min_similarity
    short_prefix, long_prefix = (
        ranked.filter(in_prefix("place", size, n))
        for n in (required_overlap(size, size), min_overlap)
    )
    index_signatures = _signatures(
        short_prefix, by_twos=is_small, singly=is_tiny | can_match_large
    )
    probe_signatures = _signatures(
        long_prefix, by_twos=is_small & ~is_tiny, singly=is_tiny | ~is_small
    )
    probes = probe_signatures.withColumnsRenamed(
        {"owner": "other", "size": "other_size", "place": "other_place"}
    )
    overlap = required_overlap(size, other_size)
    candidates = (
        tiled_join(
            probes, index_signatures, "signature", size="owners", split_by="other"
        )
        .filter(
            struct(size, "owner")
            < struct(other_size.alias("size"), col("other").alias("owner"))
        )
        .filter(
            (overlap <= size)
            & in_prefix("place", size, overlap)
            & in_prefix("other_place", other_size, overlap)
        )
        .groupBy("owner", "other", "size", "other_size")
        .agg(F.sum(F.size("signature")).alias("matches"))
        .filter(col("matches") >= least(overlap, lit(_PREFIX_MATCHES)))
    )
    elements = ranked.select("owner", "element")
    return (
        candidates.join(elements, "owner")
        .join(
            elements.withColumnRenamed("owner", "other"),
            ["other", "element"],
            "left_semi",
        )
        .groupBy("owner", "other", "size", "other_size")
        .agg(count("*").alias("shared"))
        .select(
            least("owner", "other").alias("owner_a"),
            greatest("owner", "other").alias("owner_b"),
            "shared",
            (col("shared") / (size + other_size - col("shared"))).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def _signatures(prefixes: DataFrame, by_twos: Column, singly: Column) -> DataFrame:
    """Build one- and two-element join keys, with the last element's ``place`` and an upper bound on ``owners``."""
    entries = prefixes.select(
        "owner", "size", struct("place", "element", "owners").alias("item")
    )
    singletons = entries.withColumn("prefix", F.slice(array("item"), 1, 0))
    itemset = array_append("prefix", col("item"))
    return (
        singletons.filter(singly)
        .unionByName(extend_itemsets(singletons.filter(by_twos)))
        .select(
            "owner",
            "size",
            "item.place",
            itemset.element.alias("signature"),
            itemset[0].owners.alias("owners"),
        )
    )


def _rank_by_rarity(memberships: DataFrame, min_size: int) -> DataFrame:
    """Add the set ``size``, the element's frequency (``owners``) and its rank in the set, rarest first (``place``)."""
    set_sizes = (
        memberships.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    frequencies = memberships.groupBy("element").agg(count("*").alias("owners"))
    df = lookup_join(
        lookup_join(memberships, set_sizes, "owner"), frequencies, "element"
    )
    df = df.withColumn(
        "rarity", col("owners") * 256 + pmod(xxhash64("element"), lit(256))
    )
    slice_by = when(col("size") > _ELEMENTS_PER_TASK, col("rarity")).otherwise(0)
    return running_total(
        df, ["owner"], ["rarity", "element"], slice_by, lit(1), "place"
    ).drop("rarity")


def build_overlap_edges(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Build sparse edges (``source``, ``target``) connecting owners that share at least ``min_shared`` elements.

    The edges have the same connected components as the full overlap graph, in which near-identical sets form
    a clique. To avoid that, each owner is first compared only with the minimum owner of each element, linking
    such a group to one anchor in linear time. After that, only owners with different anchors are compared.
    """
    element_stats = memberships.groupBy("element").agg(
        count("*").alias("owners"), F.min("owner").alias("leader")
    )
    shared = materialize(
        lookup_join(memberships, element_stats.filter(col("owners") > 1), "element")
    )
    anchors = (
        shared.groupBy("owner", "leader")
        .count()
        .groupBy("owner")
        .agg(
            F.min(when(col("count") >= min_shared, col("leader"))).alias("anchor"),
            F.sum("count").alias("size"),
        )
        .filter(col("size") >= min_shared)
        .select(
            "owner",
            coalesce("anchor", "owner").alias("anchor"),
            (col("size") > _SMALL_SET).alias("large"),
        )
    )
    most_frequent = (
        top_k(shared, min_shared, [desc("owners"), "element"], ["owner"])
        .groupBy("owner")
        .agg(
            collect_list(when(col("ranks") < min_shared, col("element"))).alias(
                "commonest"
            )
        )
    )
    profiles = materialize(anchors.join(most_frequent, "owner"))
    enriched = lookup_join(shared, profiles, "owner")
    rare = enriched.filter(~array_contains("commonest", col("element")))
    candidates = materialize(
        _pairs_across_anchors(
            rare.select("element", "owners", "owner", "anchor", "large")
        )
    )
    verified_pairs = _add_common_elements(candidates, profiles, shared).filter(
        col("shared") >= min_shared
    )
    small_set_edges = _link_small_sets(enriched.filter(~col("large")), min_shared)
    edges = (
        verified_pairs.select("source", "target")
        .union(profiles.select("owner", "anchor"))
        .union(small_set_edges)
    )
    return edges.filter(col("source") != col("target"))


def _link_small_sets(rows: DataFrame, min_shared: int) -> DataFrame:
    """Build edges by extending the itemsets shared across anchors. All owners of an itemset of ``min_shared``
    elements are connected, so one edge from each to the minimum owner is enough."""
    empty_prefix = F.slice(array("element"), 1, 0)
    itemsets = rows.select(
        "owner", "anchor", empty_prefix.alias("prefix"), col("element").alias("item")
    )
    for size in range(1, min_shared + 1):
        itemset_stats = itemsets.groupBy("prefix", "item").agg(
            F.min("owner").alias("least"),
            (F.min("anchor") != F.max("anchor")).alias("mixed"),
        )
        shared_itemsets = lookup_join(
            itemsets, materialize(itemset_stats.filter("mixed")), ["prefix", "item"]
        )
        if size == min_shared:
            return shared_itemsets.select("owner", "least").distinct()
        itemsets = extend_itemsets(shared_itemsets.select(*itemsets.columns))


def _pairs_across_anchors(rows: DataFrame) -> DataFrame:
    """Count the elements ``shared`` by pairs of owners with different anchors, where at least one set is large.

    One side of the join is limited to owners outside each element's most frequent anchor.
    """
    majority_anchors = (
        rows.groupBy("element", "anchor")
        .count()
        .groupBy("element")
        .agg(
            F.max(struct("count", "anchor")).anchor.alias("majority"),
            count("*").alias("anchors"),
        )
        .filter(col("anchors") > 1)
    )
    multi_anchor = lookup_join(rows, majority_anchors, "element").withColumn(
        "in_majority", col("anchor") == col("majority")
    )
    minority = multi_anchor.filter(~col("in_majority")).select(
        "element",
        "owners",
        *[col(name).alias(f"other_{name}") for name in ("owner", "anchor", "large")],
    )
    join_on_element = partial(
        tiled_join, key="element", size="owners", split_by="owner"
    )
    is_canonical_pair = col("in_majority") | (col("owner") < col("other_owner"))
    return (
        join_on_element(
            multi_anchor.filter("large"),
            minority.join(
                multi_anchor.filter("large").select("element").distinct(),
                "element",
                "semi",
            ),
        )
        .unionByName(
            join_on_element(
                multi_anchor.filter("NOT large"), minority.filter("other_large")
            )
        )
        .filter((col("anchor") != col("other_anchor")) & is_canonical_pair)
        .groupBy(
            least("owner", "other_owner").alias("source"),
            greatest("owner", "other_owner").alias("target"),
        )
        .agg(count("*").alias("shared"))
    )


def _add_common_elements(
    candidates: DataFrame, profiles: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Complete each pair's overlap count with the frequent elements excluded from candidate generation."""
    sides = ("source", "target")
    probes = candidates
    for side in sides:
        probes = probes.join(
            profiles.select(
                col("owner").alias(side), col("commonest").alias(f"of_{side}")
            ),
            side,
        )
    probes = probes.select(
        *sides, explode(array_union("of_source", "of_target")).alias("element")
    )
    for side in sides:
        probes = probes.join(
            memberships.withColumnRenamed("owner", side), [side, "element"], "left_semi"
        )
    counts = candidates.unionByName(probes.select(*sides, lit(1).alias("shared")))
    return counts.groupBy(*sides).agg(F.sum("shared").alias("shared"))
