"""Detect and remove benchmark contamination using an FM-index over each shard of the training corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, array_compact, array_distinct, array_sort, col

from shoptrail.llm.arrays import (
    sizes_to_offsets,
    distinct,
    factorize,
    index_in,
    group_by_segment,
    merge_spans,
    concat_ranges,
    is_run_start,
    find_segment_ids,
)
from shoptrail.llm.frames import annotate
from shoptrail.llm.suffixes import FmIndex
from shoptrail.llm.tokens import (
    NON_ALPHANUMERIC,
    SPANS_TYPE,
    Tokens,
    from_spans,
    to_spans,
)
from shoptrail.workspace import IterationState

_RESULT_SCHEMA = f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>, kept_text string"
# End-of-text sentinel in a shard's index. Word ids start at the next value.
_TEXT_END = 1


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Find n-grams of ``window`` words from ``benchmark`` items (``item_id``, ``text``) in ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A non-empty item shorter than
    ``window`` must match in full. Adds ``n_words``, ``n_hit`` (matched word count), ``spans`` (merged ranges of
    matched words), ``item_ids`` (distinct, as sorted strings) and ``kept_text`` (the text with the spans removed).

    Documents are never shuffled. The benchmark is sent to tasks in blocks of at most ``block_bytes`` (an oversized
    item gets its own block), and each block requires one pass over the documents.

    A null or empty text has no words and an empty ``kept_text``. Matches of an item with a null id are removed but
    not listed in ``item_ids``. An empty benchmark matches nothing. See `frames` for the handling of duplicate rows,
    extra columns and empty DataFrames.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    state = IterationState(docs.sparkSession)
    result = docs.withColumns(
        {"spans": array().cast(SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for block_id, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_id:
            result, _ = state.save(result.drop("kept_text"))
        result = annotate(
            result,
            partial(_search_shard, _BenchmarkNgrams(items, window)),
            _RESULT_SCHEMA,
            "text",
            "spans",
            "item_ids",
        )
    return result.withColumn(
        "item_ids", array_sort(array_distinct(array_compact("item_ids")))
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield benchmark items in size-limited blocks, or one empty block if there are no items."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).dropna(subset="text")
    block, size = [], 0
    for item in items.toLocalIterator():
        item_bytes = len(item.text) + len(item.item_id or "") + 1
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item_bytes
    yield block


class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, each stored as a slice of ``words``."""

    def __init__(self, items: list[Row], window: int):
        tokens = Tokens(
            pa.array([item.text for item in items], pa.large_binary()),
            NON_ALPHANUMERIC,
            lower=True,
        )
        lengths = np.minimum(tokens.counts, window)
        ngram_counts = np.where(lengths > 0, tokens.counts - lengths + 1, 0)
        self.words, self.vocabulary = factorize(tokens.values)
        self.starts = concat_ranges(tokens.bounds[:-1], ngram_counts)
        self.lengths = np.repeat(lengths, ngram_counts)
        self.items = np.repeat(np.arange(len(items)), ngram_counts)
        self.item_ids = pa.array([item.item_id for item in items], pa.string())


def _search_shard(
    phrases: _BenchmarkNgrams, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> list:
    """Search a shard for one benchmark block's n-grams and merge the matches with those of earlier blocks."""
    tokens = Tokens(texts, NON_ALPHANUMERIC, lower=True)
    starts, ends, text_indices, item_indices = _find_occurrences(phrases, tokens)
    starts, ends = map(np.append, (starts, ends), from_spans(spans, tokens.bounds))
    starts, ends, segment_ids = merge_spans(
        starts, ends, find_segment_ids(tokens.bounds, starts)
    )

    text_indices = np.append(text_indices, item_ids.value_parent_indices())
    order = np.argsort(text_indices)
    all_item_ids = pa.concat_arrays(
        [phrases.item_ids.take(item_indices), item_ids.flatten().cast(pa.string())]
    )
    return [
        tokens.counts,
        np.bincount(segment_ids, ends - starts, len(texts)).astype(np.int64),
        to_spans(starts, ends, segment_ids, tokens.bounds),
        group_by_segment(all_item_ids.take(order), text_indices[order], len(texts)),
        tokens.without(starts, ends),
    ]


def _find_occurrences(
    phrases: _BenchmarkNgrams, tokens: Tokens
) -> tuple[np.ndarray, ...]:
    """Return each match's start and exclusive end word position, and the distinct (text, item) index pairs."""
    token_ids, vocabulary = factorize(tokens.values)
    index = FmIndex(np.insert(token_ids + _TEXT_END + 1, tokens.bounds[1:], _TEXT_END))
    query_token_ids = index_in(phrases.vocabulary, vocabulary)[phrases.words]
    oov_prefix_sums = sizes_to_offsets(query_token_ids < 0)
    candidates = np.flatnonzero(
        oov_prefix_sums[phrases.starts]
        == oov_prefix_sums[phrases.starts + phrases.lengths]
    )
    lengths = phrases.lengths[candidates]
    item_indices = phrases.items[candidates]
    low, high = index.search(
        query_token_ids + _TEXT_END + 1, phrases.starts[candidates], lengths
    )

    # Identical n-grams map to the same FM-index rows, so group them across items and locate each only once.
    matched = np.flatnonzero(low < high)
    matched = matched[np.lexsort((lengths[matched], low[matched]))]
    group_offsets = np.append(
        np.flatnonzero(is_run_start(low[matched]) | is_run_start(lengths[matched])),
        len(matched),
    )
    unique_ngrams = matched[group_offsets[:-1]]
    counts = (high - low)[unique_ngrams]
    positions = index.locate(concat_ranges(low[unique_ngrams], counts))
    ngram_ids = np.repeat(np.arange(len(unique_ngrams)), counts)
    text_indices = find_segment_ids(
        tokens.bounds + np.arange(len(tokens.bounds)), positions
    )
    starts = positions - text_indices
    ends = starts + lengths[unique_ngrams][ngram_ids]

    text_indices, ngram_ids = np.divmod(
        distinct(text_indices << 32 | ngram_ids), 1 << 32
    )
    group_sizes = np.diff(group_offsets)[ngram_ids]
    pairs = (
        np.repeat(text_indices, group_sizes) << 32
        | item_indices[matched[concat_ranges(group_offsets[ngram_ids], group_sizes)]]
    )
    return starts, ends, *np.divmod(distinct(pairs), 1 << 32)
