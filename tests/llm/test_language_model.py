import math
import random
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shoptrail.llm import language_model
from shoptrail.llm.frames import CHUNK_SIZE, annotate, map_chunks
from shoptrail.llm.language_model import score_texts, train_language_model
from shoptrail.llm.log_bilinear import LogBilinear
from shoptrail.llm.saved_models import load_language_model, save_language_model
from shoptrail.llm.word_trees import WordTrees
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import work_done


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(rng.dirichlet(np.ones(7)), dimensions=3)
    network.state[:, :4] = rng.normal(0, 0.7, (len(network.state), 4))
    return network


def reference_scores(state, word1, word2):
    inputs, outputs, weights1, weights2 = np.split(
        state[:, :4].astype(float), [7, 14, 17]
    )
    return (
        outputs[:, :3]
        @ (inputs[word1, :3] @ weights1[:, :3] + inputs[word2, :3] @ weights2[:, :3])
        + outputs[:, 3]
    )


def test_probabilities_match_full_softmax(network):
    actual = network.log_probabilities(
        np.array([*product(range(7), repeat=3)]), network.log_normalisers()
    )
    for context, log_probs in zip(product(range(7), repeat=2), actual.reshape(-1, 7)):
        weights = network.unigram * np.exp(reference_scores(network.state, *context))
        assert np.exp(log_probs) == pytest.approx(weights / weights.sum(), rel=1e-4)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    trigrams = rng.integers(7, size=(6, 3))
    noise = rng.integers(7, size=(2, 4))

    def loss(state):
        total = 0
        for (word1, word2, target), negatives in zip(
            trigrams, np.repeat(noise, 3, axis=0)
        ):
            logits = reference_scores(state, word1, word2) - math.log(4)
            total += (
                np.logaddexp(0, -logits[target])
                + np.logaddexp(0, logits[negatives]).sum()
            )
        return total

    for index, grad in np.ndenumerate(network.gradient(trigrams, noise)):
        delta = np.zeros(network.state.shape)
        delta[index] = 1e-5
        assert grad == pytest.approx(
            (loss(network.state + delta) - loss(network.state - delta)) / 2e-5, abs=1e-3
        )


@pytest.mark.parametrize("shipped_words", [0, 40, 100_000])
def test_base_scores_match_smoothed_unigram_reference(spark, shipped_words):
    train_texts = [*map(prose, range(30)), *EDGE_CASE_TEXTS]
    texts = [*train_texts, *map(prose, range(30, 40)), "UNSEEN unseen"]
    model = train_language_model(
        documents(spark, train_texts),
        frequent_words=20,
        slices=1,
        shipped_words=shipped_words,
    )
    assert len(model.vocabulary.words) <= shipped_words
    counts = Counter(
        token for text in train_texts for token in [*words_of(lower(text)), None]
    )
    docs = documents(spark, [*enumerate(texts), (3, texts[3]), (None, texts[0])])
    actual = score_texts(
        with_conflicting_columns(docs, "rare", "score"), model
    ).collect()
    assert len(actual) == len(texts) + 2 and model.tokens == counts.total()
    for row in actual:
        token_counts = [
            counts[token] for token in [*words_of(lower(texts[row.doc_id or 0])), None]
        ]
        expected = sum(
            math.log10((count + 0.1) / (model.tokens + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (
            row.base_score == pytest.approx(expected, rel=1e-10)
            and -math.inf < row.score < 0
        )


def test_learns_word_order_and_scores_texts_independently(spark):
    rng = random.Random(0)
    phrases = [
        "red apples grow",
        "cold rivers run",
        "old clocks tick",
        "small birds sing",
    ]
    model = train_language_model(
        documents(spark, [" ".join(rng.choices(phrases, k=300)) for _ in range(900)])
    )
    texts = [
        phrases[0] + " " + phrases[1],
        "grow red rivers apples run cold",
        "",
        phrases[0] + " " + phrases[1],
    ]
    fluent, shuffled, _, duplicate = (
        score_texts(documents(spark, texts).coalesce(1), model)
        .orderBy("doc_id")
        .collect()
    )
    assert fluent.base_score == pytest.approx(
        shuffled.base_score
    ) and fluent.score == pytest.approx(duplicate.score)
    assert (
        fluent.score > fluent.base_score + 2
        and shuffled.score < shuffled.base_score - 2
    )


def test_distinguishes_infrequent_words_with_same_suffix(spark, store):
    rng = random.Random(0)
    phrases = ["the baker kneading", "the diver swimming"]
    docs = documents(spark, [" ".join(rng.choices(phrases, k=300)) for _ in range(900)])
    model = train_language_model(docs, frequent_words=1, shipped_words=1)
    save_language_model(spark, model, store)
    eval_docs = documents(
        spark, [" ".join(phrases), "the baker swimming the diver kneading"]
    )
    for scoring_model in (model, load_language_model(spark, store)):
        fluent, swapped = (
            score_texts(eval_docs, scoring_model).orderBy("doc_id").collect()
        )
        assert (
            fluent.base_score == pytest.approx(swapped.base_score)
            and fluent.score > swapped.score + 1
        )


def test_probabilities_sum_to_one_within_each_class():
    rng = np.random.default_rng(2)
    symbols = np.append(np.arange(4), rng.integers(3, size=40))
    masses = rng.uniform(0.1, 90, 44)
    totals = np.bincount(symbols, masses)
    trees = WordTrees.untrained(totals, symbols[4:], masses[4:], dimensions=3)
    trees.state[:] = rng.normal(0, 0.7, trees.state.shape)
    for context in rng.integers(44, size=(5, 2)):
        gains = trees.log_gains(np.array([[*context, leaf] for leaf in trees.leaves]))
        assert gains.std() > 0.1 and np.bincount(
            symbols, masses * np.exp(gains)
        ) == pytest.approx(totals, rel=1e-4)


def test_model_averaging_shuffle_does_not_grow_with_input_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(5 * cores, numPartitions=5 * cores).selectExpr(
        "id AS doc_id", "'red apples grow' AS text"
    )
    with work_done(spark) as metrics:
        model = train_language_model(docs, slices=1)
    assert model.tokens == 4 * 5 * cores
    assert metrics["shuffled"] < 2 * cores * len(model.network.state)


def test_training_and_scoring_do_not_copy_embeddings():
    n_words, rng = 100_000, np.random.default_rng(3)
    trees = WordTrees.untrained(
        np.array([n_words + 1.0]),
        np.zeros(n_words, int),
        np.ones(n_words),
        dimensions=16,
    )
    trigrams = rng.integers(n_words, size=(100, 3))
    tracemalloc.start()
    trees.learn(trigrams, rng)
    gains = trees.log_gains(trigrams)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert gains.sum() > 0 and peak_bytes < trees.state.nbytes / 4


def test_tasks_buffer_about_one_text_chunk_at_a_time(spark, monkeypatch):
    n_rows = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def track_chunk(chunk, texts):
        n_rows.add(len(texts))
        n_oversized.add(int(texts.get_total_buffer_size() > 1.5 * CHUNK_SIZE))
        return chunk

    def spy_map_chunks(docs, func, schema):
        return map_chunks(
            docs,
            lambda chunks: func(track_chunk(chunk, chunk["text"]) for chunk in chunks),
            schema,
        )

    def spy_annotate(docs, kernel, schema):
        return annotate(docs, lambda texts: kernel(track_chunk(texts, texts)), schema)

    monkeypatch.setattr(language_model, "map_chunks", spy_map_chunks)
    monkeypatch.setattr(language_model, "annotate", spy_annotate)
    docs = spark.range(48, numPartitions=1).selectExpr(
        "id AS doc_id", f"rpad(id, {CHUNK_SIZE // 16}, ' ') AS text"
    )
    scores = score_texts(docs, train_language_model(docs, slices=1)).collect()
    assert [(row.n_tokens, row.n_known) for row in scores] == [(2, 2)] * 48
    assert (n_rows.value, n_oversized.value) == (3 * 48, 0)


def test_handles_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    row = score_texts(documents(spark, ["a b"]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0
