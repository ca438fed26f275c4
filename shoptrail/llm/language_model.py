"""Score texts with a neural language model trained on the full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated by an end token (the empty string). The
`log_bilinear` network predicts symbols: one per frequent word and one per suffix class. Within a class, `word_trees`
predicts the word, using embeddings for all words that reach a minimum count. Words too rare to train on share one
leaf, whose probability is split by their smoothed counts. Every word in the corpus therefore has its own probability,
and these sum to 1 when one out-of-vocabulary word per class is included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm.arrays import (
    factorize,
    flatten_bytes,
    index_in,
    group_by_segment,
    offsets_to_segment_ids,
    is_run_start,
)
from shoptrail.llm.frames import (
    annotate,
    limit_arrow_batch_size,
    map_chunks,
    rechunk_batches,
)
from shoptrail.llm.log_bilinear import LogBilinear
from shoptrail.llm.tokens import Tokens
from shoptrail.llm.word_trees import WordTrees
from shoptrail.operators.joins import skew_join
from shoptrail.workspace import IterationState, materialize

SMOOTHING = 0.1
_ENDING_CLASSES = 510
_LONGEST_SHIPPED_BYTES = 64
_SENT_ROWS = 8192
_PARTIAL_SCORES = "n_tokens long, n_known long, log_counts double, log_gain double, rare array<struct<word: binary, times: long>>"


@dataclass(frozen=True)
class Vocabulary:
    """Size-bounded counts broadcast to tasks: the most frequent ``words`` and each symbol's smoothed count."""

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds every training ``word`` with its ``count`` and grows with the corpus.

    ``tree_words`` also grows with the corpus. These words have a leaf in ``trees`` but no dedicated symbol.
    """

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    network: LogBilinear
    tree_words: pa.Array
    trees: WordTrees


def train_language_model(
    docs: DataFrame,
    frequent_words: int = 1_500,
    dimensions: int = 16,
    slices: int = 3,
    shipped_words: int = 250_000,
    min_count: int = 50,
) -> LanguageModel:
    """Count words and train a language model on every token in ``docs``.

    Every word seen at least ``min_count`` times gets its own embeddings, which are broadcast to all tasks. The top
    ``frequent_words`` words are predicted directly, and the rest through their suffix class.

    Documents are hash-partitioned into ``slices`` that are processed sequentially. For each slice, one task per core
    trains the current network on its partition, and the results are averaged, weighted by token count (McDonald, Hall
    and Mann, 2010). The number of models to average is therefore independent of corpus size. Counts are broadcast for
    at most ``shipped_words`` words; the rest are joined in during scoring.

    A null text counts as a single end token, and rows are not deduplicated. Empty input returns an untrained model.
    """
    chunk_counts = map_chunks(
        docs.select("text"), _count_tokens, "word binary, ending int, count long"
    )
    with limit_arrow_batch_size(docs.sparkSession):
        counts = materialize(
            chunk_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
        )
    class_totals = np.zeros((_ENDING_CLASSES, 2), np.int64)
    for suffix_class, *totals in (
        counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        class_totals[suffix_class] = totals

    words, word_counts = _get_most_frequent_words(counts, shipped_words)
    frequent_masses = word_counts[:frequent_words] + SMOOTHING
    excluded_masses = np.bincount(
        _get_suffix_classes(words[:frequent_words]), frequent_masses, _ENDING_CLASSES
    )
    masses = np.append(
        np.maximum(class_totals @ [1, SMOOTHING] - excluded_masses, 0) + SMOOTHING,
        frequent_masses,
    )
    vocabulary = Vocabulary(words, word_counts, masses)
    # Copy the slice; otherwise the buffer holding all words would be serialized to the tasks.
    frequent_vocab = Vocabulary(
        pa.concat_arrays([words[:frequent_words]]), word_counts[:frequent_words], masses
    )

    tree_words, tree_counts = _sort_by_count_desc(
        counts.filter(F.col("count") >= min_count)
    )
    in_class = index_in(tree_words, words[:frequent_words]) < 0
    tree_words = tree_words.filter(in_class)
    trees = WordTrees.untrained(
        masses,
        _get_suffix_classes(tree_words),
        tree_counts[in_class] + SMOOTHING,
        dimensions,
    )

    network = LogBilinear.untrained(masses / masses.sum(), dimensions)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    for slice_id in range(slices):
        texts = (
            docs.filter(pmod(xxhash64("doc_id"), slices) == slice_id)
            .select("text")
            .coalesce(num_cores)
        )
        network, trees = _train_and_average(
            texts, frequent_vocab, network, tree_words, trees, seed=slice_id
        )
    return LanguageModel(
        counts,
        *class_totals.sum(axis=0).tolist(),
        vocabulary,
        network,
        tree_words,
        trees,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per document.

    Both scores are log10 probabilities of the full text: ``score`` uses the model, and ``base_score`` uses only the
    smoothed counts. A null or blank text counts as a single end token. Duplicate rows and rows with null ids are
    preserved, extra columns are dropped, and empty input returns an empty result.
    """
    parts = (
        model.vocabulary,
        model.network,
        model.network.log_normalisers(),
        model.tree_words,
        model.trees,
    )
    with _broadcast_model(docs.sparkSession, parts) as shared, limit_arrow_batch_size(
        docs.sparkSession
    ):
        scored = annotate(
            docs.select("doc_id", "text"),
            partial(_score_chunk, shared),
            _PARTIAL_SCORES,
        ).drop("text")
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

    rare_words = skew_join(
        scored.select("row", inline("rare")),
        model.counts.drop("ending"),
        "word",
        "left",
    )
    term_freq = F.col("times")
    corpus_count = zeroifnull("count")
    rare_sums = rare_words.groupBy("row").agg(
        F.sum(when(corpus_count > 0, term_freq)).alias("rare_known"),
        F.sum(term_freq * log10(corpus_count + SMOOTHING)).alias("rare_log_counts"),
    )
    log_counts = F.col("log_counts") + zeroifnull("rare_log_counts")
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_gain")).alias("score"),
    )


@contextmanager
def _broadcast_model(spark: SparkSession, parts: tuple) -> Iterator[Broadcast[tuple]]:
    """Broadcast model components and destroy the broadcast on exit.

    A worker deserializes a broadcast once, whereas it keeps a closure's bytes and deserializes them for every task.
    """
    shared = spark.sparkContext.broadcast(parts)
    try:
        yield shared
    finally:
        shared.destroy()


def _get_most_frequent_words(
    counts: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return up to ``limit`` words and their counts, most frequent first. The cutoff comes from a count histogram."""
    short = counts.filter(length("word") <= _LONGEST_SHIPPED_BYTES)
    histogram = (
        short.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(limit)
        .toArrow()
    )
    cutoffs = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= limit
    ]
    return _sort_by_count_desc(
        short.filter(F.col("count") >= int(cutoffs[-1]) if cutoffs.size else lit(False))
    )


def _sort_by_count_desc(counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    table = counts.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    return (
        table["word"].combine_chunks().cast(pa.large_binary()),
        table["count"].to_numpy(),
    )


def _train_and_average(
    texts: DataFrame,
    vocabulary: Vocabulary,
    network: LogBilinear,
    tree_words: pa.Array,
    trees: WordTrees,
    seed: int,
) -> tuple[LogBilinear, WordTrees]:
    """Train one model per partition and average the parameters, weighted by token count.

    Each tree row is averaged over the tasks that updated it, so a task emits only the tree rows its texts affect.
    """
    state_cols = [f"cell_{i}" for i in range(network.state.shape[1])]
    schema = "row long, tokens long, " + ", ".join(f"{col} float" for col in state_cols)
    means = [
        (F.sum(F.col(col) * F.col("tokens")) / F.sum("tokens")).cast("float").alias(col)
        for col in state_cols
    ]
    iteration_state = IterationState(texts.sparkSession)
    parts = vocabulary, network, tree_words, trees
    with _broadcast_model(texts.sparkSession, parts) as shared, limit_arrow_batch_size(
        texts.sparkSession
    ):
        partition_states = map_chunks(
            texts, partial(_train_partition, shared, seed), schema
        )
        averaged, _ = iteration_state.save(partition_states.groupBy("row").agg(*means))
    state = np.vstack([network.state, trees.state])
    for batch in averaged.toArrow().to_batches():
        state[batch["row"].to_numpy()] = np.column_stack(
            [batch[col].to_numpy() for col in state_cols]
        )
    iteration_state.release()
    network_state, tree_state = np.split(state, [len(network.state)])
    return LogBilinear(network.unigram, network_state), replace(trees, state=tree_state)


class _TokenStream:
    """A chunk's tokens, dictionary-encoded as ``ids`` into its distinct ``words``. The last word is the end token."""

    def __init__(self, texts: pa.Array):
        tokens = Tokens(texts, lower=True)
        ids, words = factorize(tokens.values)
        self.ids = np.insert(ids, tokens.bounds[1:], len(words))
        self.words = pa.concat_arrays([words, pa.array([b""], words.type)])
        self.bounds = tokens.bounds + np.arange(len(tokens.bounds))

    def places_in(self, *word_lists: pa.Array) -> np.ndarray:
        """Return each word's index in each list, or -1. The hash table is built on the chunk's words, not the lists."""
        word_ids = index_in(pa.concat_arrays(word_lists), self.words)
        # Arrow's memory pool would otherwise retain the hash table memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        indices = np.full((len(word_lists), len(self.words) + 1), -1, np.int32)
        for row, ids in zip(
            indices, np.split(word_ids, np.cumsum([*map(len, word_lists)]))
        ):
            row[ids] = np.arange(len(ids))
        return indices[:, :-1]

    def symbols(self, vocabulary: Vocabulary, ranks: np.ndarray) -> np.ndarray:
        """Return each word's dedicated symbol, falling back to the symbol of its suffix class."""
        symbols = ranks + _ENDING_CLASSES
        return np.where(
            (ranks >= 0) & (symbols < len(vocabulary.masses)),
            symbols,
            _get_suffix_classes(self.words),
        )

    def leaves(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        tree_idx: np.ndarray,
        trees: WordTrees,
    ) -> np.ndarray:
        """Return each word's dedicated leaf, falling back to the leaf of its symbol."""
        return trees.leaves[
            np.where(tree_idx >= 0, tree_idx + len(vocabulary.masses), symbols)
        ]

    def trigrams(self, word_codes: np.ndarray) -> np.ndarray:
        """Return the trigram of codes ending at each token. Each text is left-padded with end tokens."""
        codes = word_codes.astype(np.int32)[self.ids]
        trigrams = np.column_stack([np.roll(codes, 2), np.roll(codes, 1), codes])
        trigrams[self.bounds[:-1], 0] = word_codes[-1]
        return trigrams


def _get_suffix_classes(words: pa.Array) -> np.ndarray:
    """Return each word's suffix class, based on its last two bytes. Class 0 is reserved for the end token."""
    content, offsets = flatten_bytes(words)
    padded = np.frombuffer(b"\0\0" + content, np.uint8)
    sizes = np.diff(offsets)
    suffix = (
        np.where(sizes > 1, padded[offsets[1:]], 0).astype(np.int32) * 256
        + padded[offsets[1:] + 1]
    )
    return np.where(sizes > 0, 1 + suffix % (_ENDING_CLASSES - 1), 0)


def _count_tokens(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in chunks:
        stream = _TokenStream(chunk["text"])
        yield [stream.words, _get_suffix_classes(stream.words), np.bincount(stream.ids)]


def _train_partition(
    shared: Broadcast[tuple], seed: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Train a copy of the model on one partition and yield the updated state rows."""
    vocabulary, network, tree_words, trees = shared.value
    local_network = LogBilinear(network.unigram, network.state)
    num_tokens = 0
    local_trees = replace(trees, state=trees.state.copy())
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    for texts in rechunk_batches(chunk["text"] for chunk in chunks):
        stream = _TokenStream(texts)
        ranks, tree_idx = stream.places_in(vocabulary.words, tree_words)
        symbols = stream.symbols(vocabulary, ranks)
        local_network.learn(stream.trigrams(symbols), rng)
        local_trees.learn(
            stream.trigrams(stream.leaves(vocabulary, symbols, tree_idx, trees)), rng
        )
        num_tokens += len(stream.ids)
    if num_tokens:
        yield [
            np.arange(len(local_network.state)),
            np.full(len(local_network.state), num_tokens),
            *local_network.state.T,
        ]
    updated_rows = np.flatnonzero((local_trees.state != trees.state).any(axis=1))
    for start in range(0, len(updated_rows), _SENT_ROWS):
        rows = updated_rows[start : start + _SENT_ROWS]
        yield [
            rows + len(local_network.state),
            np.full(len(rows), num_tokens),
            *local_trees.state[rows].T,
        ]


def _score_chunk(shared: Broadcast[tuple], texts: pa.Array) -> list:
    """Return each text's partial scores, along with the rare words whose counts were not broadcast."""
    vocabulary, network, log_normalisers, tree_words, trees = shared.value
    stream = _TokenStream(texts)
    ranks, tree_idx = stream.places_in(vocabulary.words, tree_words)
    symbols = stream.symbols(vocabulary, ranks)
    trigrams = stream.trigrams(symbols)
    doc_idx = offsets_to_segment_ids(stream.bounds)
    log_gains = (
        network.log_probabilities(trigrams, log_normalisers)
        - np.log(vocabulary.masses)[trigrams[:, 2]]
    )
    log_gains += trees.log_gains(
        stream.trigrams(stream.leaves(vocabulary, symbols, tree_idx, trees))
    )
    log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0)[ranks]

    is_rare = (ranks < 0)[stream.ids]
    doc_word_keys = np.sort(doc_idx[is_rare] << 32 | stream.ids[is_rare])
    run_starts = np.flatnonzero(is_run_start(doc_word_keys))
    rare_doc_idx, rare_word_ids = np.divmod(doc_word_keys[run_starts], 1 << 32)
    rare_fields = [
        stream.words.take(rare_word_ids),
        np.diff(run_starts, append=len(doc_word_keys)),
    ]
    return [
        np.diff(stream.bounds),
        np.bincount(doc_idx[~is_rare], minlength=len(texts)),
        np.bincount(doc_idx, log_counts[stream.ids]),
        np.bincount(doc_idx, log_gains) / math.log(10),
        group_by_segment(
            pa.StructArray.from_arrays(rare_fields, ["word", "times"]),
            rare_doc_idx,
            len(texts),
        ),
    ]
