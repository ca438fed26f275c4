import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from shoptrail.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    prose,
    sliding_windows,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df


def simhash(text):
    words = words_of(lower(text))
    shingles = sliding_windows(words, min(len(words), 3)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(size, edges):
    labels = np.arange(size)
    for left, right in edges:
        labels[labels == max(labels[left], labels[right])] = min(
            labels[left], labels[right]
        )
    return labels.tolist()


def close_pairs(fingerprints, max_distance=3):
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    )


def test_groups_match_all_pairs_comparison(spark):
    texts = [
        f"{prose(doc_id % 9, 400)} {prose(100 + doc_id, doc_id % 14)}"
        for doc_id in range(120)
    ] + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(documents(spark, texts), "fingerprint", "first")
    actual = find_near_duplicate_groups(docs).orderBy("doc_id").collect()
    expected = [*map(simhash, texts)]
    assert [row.fingerprint % 2**64 for row in actual] == expected
    assert [row.component_id for row in actual] == components(
        len(texts), close_pairs(expected)
    )
    assert len({row.component_id for row in actual}) < len(set(expected))


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    row = (
        with_fingerprints(documents(spark, ["Two\n WORDS"]))
        .withColumn("own", xxhash64(lit("two words")))
        .first()
    )
    assert row.fingerprint == row.own


@pytest.mark.parametrize(
    ("distance", "segment_bits", "max_cell"), [(3, 2, 256), (3, 8, 16), (2, 4, 8)]
)
def test_oversized_buckets_preserve_connected_components(
    spark, distance, segment_bits, max_cell
):
    rng = random.Random(segment_bits)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(30, 64), rng.randint(2, 6)))
        for _ in range(1_500)
    ]
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_spanning_edges(
        make_df(spark, zip(signed), "fingerprint long"),
        distance,
        segment_bits,
        max_cell,
    ).collect()
    actual = [(signed.index(source), signed.index(target)) for source, target in edges]
    assert components(len(fingerprints), actual) == components(
        len(fingerprints), close_pairs(fingerprints, distance)
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    fingerprints_df = spark.range(1024).toDF("fingerprint")
    assert (
        find_spanning_edges(fingerprints_df).count()
        < 10 * 1024
        < len(close_pairs(range(1024)))
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (4, prose(1)),
        (4, prose(1)),
        (9, prose(1)),
        (None, prose(1)),
        (None, prose(2)),
        (6, None),
        (7, " "),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[:2] for row in deduped_df.orderBy("doc_id").collect()] == [
        (None, prose(2)),
        (4, prose(1)),
        (6, None),
    ]
    assert sorted(
        row.component_id or 0 for row in find_near_duplicate_groups(docs).collect()
    ) == [0, 4, 4, 4, 4, 6, 6]
    assert drop_near_duplicates(documents(spark, [])).collect() == []
