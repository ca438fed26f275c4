import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.substring_dedup import (
    _filter_duplicate_keys,
    _DoublingLevel,
    find_longest_shared_windows,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sliding_windows,
    with_conflicting_columns,
    words_of,
)


def brute_force(texts, window):
    seen = set()
    for words in map(words_of, texts):
        ngrams = sliding_windows(words, window)
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        yield len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


def make_number_text(start, count):
    return " ".join(map(str, range(start, start + count)))


@pytest.mark.parametrize(("window", "first_length"), [(11, 1), (12, 3), (9, 16)])
def test_passage_removal_matches_brute_force(spark, window, first_length):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "A\n"], k=rng.randint(0, 60))) for _ in range(120)
    ] + EDGE_CASE_TEXTS * 2
    rows = rng.sample([*enumerate(texts)], len(texts))
    actual = (
        remove_repeated_passages(documents(spark, rows), window, first_length)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_words, row.n_removed, words_of(row.kept_text)) for row in actual
    ] == [*brute_force(texts, window)]


def test_removes_only_cross_document_duplicates_of_at_least_50_words(spark):
    rows = [
        (None, make_number_text(0, 50)),
        (-5, make_number_text(0, 100)),
        (-5, make_number_text(0, 100)),
        (1, f"new\n{make_number_text(7, 50)}\tend"),
        (2, make_number_text(7, 49)),
        (3, f"{make_number_text(500, 60)} {make_number_text(500, 60)}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "n_words")
    actual = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [row.n_removed for row in actual] == [50, 0, 0, 50, 0, 0]
    assert (
        actual[3].kept_text,
        [*map(tuple, actual[3].spans)],
        actual[3].text_hash,
    ) == ("new\n\tend", [(1, 51)], "mine")


def test_handles_duplicate_free_and_empty_input(spark):
    actual = remove_repeated_passages(documents(spark, [prose(1), prose(2)])).collect()
    assert [row.kept_text == row.text for row in actual] == [True, True]
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_window_length_doubles_until_no_shared_windows_remain(spark):
    texts = [
        make_number_text(0, 300),
        make_number_text(5, 128),
        make_number_text(200, 63),
        make_number_text(280, 15),
        "same " * 200,
        None,
    ]
    actual = (
        find_longest_shared_windows(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.shared_length for row in actual] == [128, 128, 32, 0, 0, 0]


@pytest.mark.parametrize("length", [16, 50])
def test_duplicate_key_filter_streams_hot_key_with_bounded_buffering(length):
    level = _DoublingLevel(length, 50, 1)
    doc_ids = np.random.default_rng(0).permutation(2_000) // 2
    consumed_shards = []

    def generate_batches():
        for shard, doc_id in enumerate(doc_ids):
            records = np.zeros(3, level.record)
            # Three window keys: one shared by all shards, one by two distant shards, and one unique to this shard.
            records["key_low"], records["place"] = (
                0,
                1 + shard % 1_000,
                5_000 + shard,
            ), range(3)
            if level.is_last:
                records["earliest_id"] = doc_id
            consumed_shards.append(shard)
            columns = {"bucket": [0], "shard": [shard], "records": [records.tobytes()]}
            yield pa.record_batch({**columns, "documents": pa.nulls(1, pa.binary())})

    duplicates, hot_key_count, max_pending = {}, 0, 0
    for batch in _filter_duplicate_keys(level, generate_batches(), per_round=90):
        max_pending = max(max_pending, len(consumed_shards) - hot_key_count)
        for row in batch.to_pylist():
            for record in np.frombuffer(row["records"], level.record):
                duplicates[row["shard"], record["place"]] = record
                hot_key_count += record["place"] == 0
    assert set(duplicates) == {
        (shard, position) for shard in range(2_000) for position in (0, 1)
    }
    assert hot_key_count == 2_000 and max_pending < 40
    for (shard, position), record in duplicates.items() if level.is_last else ():
        min_doc_id = doc_ids[shard % 1_000 :: 1_000].min() if position else 0
        assert (record["earliest_id"] < doc_ids[shard]) == (min_doc_id < doc_ids[shard])
