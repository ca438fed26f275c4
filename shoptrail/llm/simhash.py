"""Near-duplicate detection with SimHash, using a grid-based range join on per-segment popcounts.

Each fingerprint is embedded as the vector of its segment popcounts. Flipping a bit changes one popcount by one, so
the Manhattan distance between two embeddings is a lower bound on the fingerprints' Hamming distance. Points within
distance d differ on at most d axes. The axes are assigned to groups round-robin, and each combination of d groups
defines a grid that ignores those axes and has unit-width cells along the rest. Any two points within distance d
therefore share a cell in at least one grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from shoptrail.llm.arrays import (
    sizes_to_offsets,
    factorize,
    flatten_bytes,
    flatten_lists,
    offsets_to_segment_ids,
    concat_ranges,
)
from shoptrail.llm.frames import DOC_KEY, annotate, wrap_with_doc_key, doc_key_columns
from shoptrail.llm.tokens import Tokens
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import skew_join
from shoptrail.workspace import materialize

SEED = 42
# Cost of shuffling one row, expressed as a number of pairwise comparisons.
_COMPARISONS_PER_ROW = 50


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` column.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Each shingle is
    ``shingle`` words, ASCII-lowercased and joined with spaces. A shorter text forms a single shingle, and null
    or blank text gets fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("shingle must be at least 1")
    return annotate(docs, partial(_compute_fingerprints, shingle), "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest ``doc_id``
    in the connected component, or null if all its ids are null. Null and blank texts are matched like any other.
    Duplicate rows are preserved, other columns are dropped, and empty input produces an empty result.
    """
    return _assign_components(docs, shingle, max_distance).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per group from `find_near_duplicate_groups`, choosing the smallest id."""
    canonical_keys = materialize(
        _assign_components(docs, shingle, max_distance)
        .select("first.rank_id", "first.text_hash")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(lit(0)))
    unique_docs = (
        wrap_with_doc_key(docs).withColumn("copy", row_number).filter("copy = 1")
    )
    return unique_docs.join(canonical_keys.hint("merge"), DOC_KEY).select("row.*")


def _assign_components(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """Return each document's ``fingerprint`` and the canonical document (``first``) of its component."""
    doc_fingerprints = materialize(
        with_fingerprints(
            docs.select("doc_id", "text", *doc_key_columns()), shingle
        ).drop("text")
    )
    points = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        )
    )
    components = connected_components(
        materialize(find_spanning_edges(points.select("fingerprint"), max_distance))
    )
    connected = materialize(
        points.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    canonical_by_component = materialize(
        connected.groupBy("component").agg(F.min("first").alias("first"))
    )
    connected_with_canonical = skew_join(
        connected.drop("first"), canonical_by_component, "component"
    ).drop("component")
    canonical_by_fingerprint = materialize(
        points.join(connected, "fingerprint", "anti").unionByName(
            connected_with_canonical
        )
    )
    return skew_join(doc_fingerprints, canonical_by_fingerprint, "fingerprint")


def find_spanning_edges(
    points: DataFrame,
    max_distance: int = 3,
    segment_bits: int = 2,
    max_cell_size: int = 256,
) -> DataFrame:
    """Return (``source``, ``target``) edges spanning each near-duplicate component of distinct ``fingerprint`` values.

    Cells with more than ``max_cell_size`` points are split until they are small enough, without losing any matches.
    Each task reduces its matches to star graphs, so a dense cluster of near-duplicates never emits all of its pairs.
    """
    if (
        segment_bits not in (1, 2, 4, 8)
        or not 0 <= max_distance < 64 // segment_bits
        or max_cell_size < 2**max_distance
    ):
        raise ValueError(
            "need segments of 1, 2, 4 or 8 bits, more of them than max_distance, and larger cells"
        )
    masks = _choose_grid_masks(points.count(), max_distance, segment_bits)
    grids = explode(
        array(*[lit(_to_signed_int64(mask)).cast("long") for mask in masks])
    )
    cells = (
        points.select(
            "fingerprint",
            _segment_popcounts(col("fingerprint"), segment_bits).alias("counts"),
        )
        .withColumn("axes", grids)
        .select(
            "fingerprint",
            "counts",
            xxhash64("axes", col("counts").bitwiseAND(col("axes"))).alias("cell"),
        )
    )
    cell_members = (
        reduce(
            DataFrame.unionByName,
            _split_oversized_cells(cells, max_distance, max_cell_size),
        )
        .repartition("cell")
        .groupBy("cell")
        .agg(collect_list(struct("fingerprint", "counts")).alias("members"))
        .filter(size("members") > 1)
    )
    return cell_members.mapInArrow(
        partial(_link_within_cells, max_distance, segment_bits),
        "source long, target long",
    )


def _segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its popcount."""
    popcounts = []
    for start in range(0, 64, segment_bits):
        segment = shiftrightunsigned(fingerprint, start).bitwiseAND(2**segment_bits - 1)
        popcounts.append(shiftleft(bit_count(segment).cast("long"), start))
    return reduce(lambda acc, popcount: acc.bitwiseOR(popcount), popcounts)


def _choose_grid_masks(
    num_points: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Return one bitmask of unit-width axes per grid, minimizing estimated cost. Larger inputs get more, finer grids."""
    num_axes = 64 // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(num_groups: int) -> float:
        expected_collisions = num_points * collision_prob ** (
            num_axes * (num_groups - max_distance) / num_groups
        )
        return math.comb(num_groups, max_distance) * (
            _COMPARISONS_PER_ROW + expected_collisions
        )

    num_groups = min(range(max_distance + 1, num_axes + 1), key=estimate_cost)
    return [
        sum(
            (2**segment_bits - 1) << axis * segment_bits
            for axis in range(num_axes)
            if axis % num_groups not in ignored_groups
        )
        for ignored_groups in combinations(range(num_groups), max_distance)
    ]


def _split_oversized_cells(
    cells: DataFrame, max_distance: int, max_cell_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of points keyed by ``cell``, repeatedly splitting oversized cells into subcells.

    The bits that vary within an oversized cell are split into ``max_distance`` + 1 parts. Matching points must agree
    on at least one part, so each part defines a finer grid whose cells have fewer varying bits.
    """
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    subcell_id = xxhash64("cell", "part", col("fingerprint").bitwiseAND(col("part")))
    while True:
        cell_stats = cells.groupBy("cell").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        should_split = (col("size") > max_cell_size) & (
            bit_count("varying") > max_distance
        )
        part_masks = _split_bits_round_robin(col("varying"), max_distance + 1)
        oversized_cells = materialize(
            cell_stats.filter(should_split).select("cell", part_masks.alias("parts"))
        )
        if oversized_cells.isEmpty():
            yield cells
            return
        cells_with_parts = skew_join(cells, oversized_cells, "cell", "left")
        yield cells_with_parts.filter(col("parts").isNull()).drop("parts")
        exploded = cells_with_parts.withColumn("part", explode("parts"))
        cells = materialize(
            exploded.select("fingerprint", "counts", subcell_id.alias("cell"))
        )


def _split_bits_round_robin(bits: Column, num_parts: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across an array of ``num_parts`` masks."""
    single_bit_masks = array(
        *[lit(_to_signed_int64(1 << position)).cast("long") for position in range(64)]
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(part: Column) -> Column:
        part_bits = F.filter(set_bits, lambda _, i: i % num_parts == part)
        return aggregate(
            part_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_parts - 1)), build_mask)


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _compute_fingerprints(shingle: int, texts: pa.Array) -> list[np.ndarray]:
    words = Tokens(texts, lower=True)
    word_bytes, word_offsets = flatten_bytes(words.values)
    joined_words = np.insert(
        np.frombuffer(word_bytes, np.uint8), word_offsets[1:], ord(" ")
    ).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))
    shingle_lengths = np.minimum(words.counts, shingle)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    doc_indices = offsets_to_segment_ids(sizes_to_offsets(shingle_counts))
    slices = map(
        slice,
        memoryview(word_starts[starts]),
        memoryview(word_starts[starts + shingle_lengths[doc_indices]] - 1),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest, map(joined_words.__getitem__, slices), repeat(SEED)
        ),
        "<u8",
        len(starts),
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    ]


def _link_within_cells(
    max_distance: int, segment_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield spanning edges for the matches in each cell, filtering pairs by Manhattan and then Hamming distance."""
    byte_to_popcounts = (
        np.arange(256)[:, None] >> np.arange(0, 8, segment_bits) & 2**segment_bits - 1
    )
    distance_table = np.abs(byte_to_popcounts[:, None] - byte_to_popcounts).sum(
        axis=2, dtype=np.uint8
    )
    for batch in batches:
        members, offsets = flatten_lists(batch["members"])
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        popcounts = members.field("counts").to_numpy()
        node_ids, unique_fingerprints = factorize(members.field("fingerprint"))
        roots = np.arange(len(unique_fingerprints))
        left = np.arange(len(fingerprints))
        cell_ends = offsets[1:][offsets_to_segment_ids(offsets)]
        gap = 1
        while (left := left[left + gap < cell_ends[left]]).size:
            manhattan = distance_table[
                popcounts[left].view(np.uint8), popcounts[left + gap].view(np.uint8)
            ]
            candidates = left[manhattan.reshape(-1, 8).sum(axis=1) <= max_distance]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + gap]
                )
                <= max_distance
            ]
            roots = _union_components(roots, node_ids[matches], node_ids[matches + gap])
            gap += 1
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "source": unique_fingerprints.take(non_roots),
                "target": unique_fingerprints.take(roots[non_roots]),
            }
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each (``left``, ``right``) pair and return every node's root, the smallest node in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
