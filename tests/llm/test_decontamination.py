import random
import re

import pytest

from shoptrail.llm.decontamination import decontaminate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    documents,
    lower,
    sliding_windows,
    with_conflicting_columns,
)
from tests.support import make_df


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(text, items, window):
    words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        length = min(len(split(item_text)), window)
        item_ngrams = set(sliding_windows(split(item_text), length)) - {()}
        for start, ngram in enumerate(sliding_windows(words, length)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    clean_words = [
        word for position, word in enumerate(words) if position not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
        clean_words,
    )


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_matches_brute_force_ngram_scan(spark, block_bytes):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "9"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = [(item_id, make_text(rng.randint(3, 12))) for item_id in range(12)]
    items += [
        (20, items[0][1]),
        (20, "ONE"),
        (21, None),
        (22, "?!"),
        (None, "two words"),
        (23, "same " * 7),
    ]
    rows = [
        *enumerate(
            [*(make_text(rng.randint(0, 90)) for _ in range(150)), *EDGE_CASE_TEXTS]
        ),
        (None, "one"),
        (None, "one"),
    ]
    benchmark = make_df(spark, items, TABLES["benchmark"])
    results = decontaminate(
        documents(spark, rows), benchmark, window=5, block_bytes=block_bytes
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        hit_positions = [
            position for start, end in row.spans for position in range(start, end)
        ]
        assert (
            row.n_words,
            row.n_hit,
            hit_positions,
            row.item_ids,
            split(row.kept_text),
        ) == brute_force(row.text, items, 5)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_ngrams_do_not_cross_document_boundaries(spark):
    benchmark = make_df(spark, [(1, "green tea")], TABLES["benchmark"])
    docs = with_conflicting_columns(
        documents(spark, ["green", "tea", "Hot: Green, TEA!"]), "spans", "n_hit"
    ).coalesce(1)
    results = decontaminate(docs, benchmark).collect()
    assert [(row.n_hit, row.kept_text, row.row) for row in results] == [
        (0, "green", "mine"),
        (0, "tea", "mine"),
        (2, "Hot: !", "mine"),
    ]


def test_handles_empty_tables_and_partition_without_words(spark):
    benchmark = make_df(spark, [(1, "word")], TABLES["benchmark"])
    assert decontaminate(documents(spark, []), benchmark).collect() == []
    assert decontaminate(documents(spark, [None]), benchmark).first().kept_text == ""
    assert (
        decontaminate(documents(spark, ["word"]), benchmark.limit(0)).first().n_hit == 0
    )
