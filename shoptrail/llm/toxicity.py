"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic regression model over the words and word stems in a text, plus the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those probabilities, so each
classifier learns how reliable the preceding ones are on unseen text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    desc,
    length,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from shoptrail.llm.arrays import (
    distinct,
    factorize,
    flatten_lists,
    index_in,
    group_by_segment,
    offsets_to_segment_ids,
    is_run_start,
    find_segment_ids,
)
from shoptrail.llm.fitting import sample_labelled_docs, minimize, sigmoid
from shoptrail.llm.frames import annotate, map_chunks
from shoptrail.llm.tokens import NON_ALPHANUMERIC, Tokens
from shoptrail.workspace import materialize

# Common English keywords that identify the abuse category of a text already known to be toxic.
CATEGORY_KEYWORDS = {
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}
_STEM_BYTES = (4, 6, 8)
_MAX_FEATURE_BYTES = 64
_MINHASH_SHINGLE_SIZE = 5
# Feature selection thresholds: the ratio of positive to negative class frequency, and the G statistic for p < 0.0001.
_MIN_LIFT, _MIN_G = 10, 15.1


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression model for one category, with a weight per feature and per preceding category."""

    category: str
    feature_weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    def predict(
        self, texts: np.ndarray, features: np.ndarray, earlier: np.ndarray
    ) -> np.ndarray:
        feature_logits = np.bincount(
            texts, self.feature_weights[features], len(earlier)
        )
        return sigmoid(feature_logits + earlier @ self.chain_weights + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    features: pa.Array
    links: tuple[CategoryClassifier, ...]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    max_examples: int = 50_000,
    max_features: int = 20_000,
    folds: int = 5,
) -> ClassifierChain:
    """Fit a chain on at most ``max_examples`` of the ``docs`` that have ``labels`` (``doc_id`` and the ``categories``).

    The last category is the overall toxicity label. Labels rarely distinguish types of abuse, so the chain starts with
    weakly labelled categories from ``cues``: an example is positive if its overall label is 1 and it contains one of
    the keywords. Pass empty ``cues`` if the labels cover all categories. Near-duplicates are collapsed into one
    example, so they are not overweighted and do not leak across folds.

    A null label excludes the example from that classifier. A classifier with no examples always predicts close to 0.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2")
    label_cols = [*cues, *categories]
    sample = sample_labelled_docs(docs, labels, categories, max_examples)
    sample = sample.withColumns(
        {
            name: col(categories[-1]) * _contains_any_word(words)
            for name, words in cues.items()
        }
    )
    by_minhash = annotate(sample, _compute_minhash, "family long").groupBy(
        "family", *label_cols
    )
    examples = materialize(by_minhash.agg(F.min("text").alias("text")))
    features = _select_features(examples, label_cols, max_features)

    encoded = annotate(
        examples, partial(_extract_feature_lists, features), "features array<long>"
    ).drop("text")
    table = encoded.toArrow().sort_by(
        [(name, "ascending") for name in ("family", *label_cols)]
    )
    feature_ids, offsets = flatten_lists(table["features"].combine_chunks())
    text_ids = offsets_to_segment_ids(offsets)
    feature_ids = feature_ids.to_numpy()
    fold_ids = table["family"].to_numpy() % folds
    classifiers = []
    chain_scores = np.zeros((len(table), 0))
    for name in label_cols:
        targets = table[name].fill_null(-1).to_numpy()
        fit = partial(
            _fit_category_classifier,
            name,
            text_ids,
            feature_ids,
            len(features),
            chain_scores,
            targets == 1,
        )
        classifiers.append(fit(targets >= 0))
        out_of_fold_scores = np.zeros(len(table))
        for fold in range(folds) if name != label_cols[-1] else ():
            predictions = fit((targets >= 0) & (fold_ids != fold)).predict(
                text_ids, feature_ids, chain_scores
            )
            out_of_fold_scores = np.where(
                fold_ids == fold, predictions, out_of_fold_scores
            )
        chain_scores = np.column_stack([chain_scores, out_of_fold_scores])
    return ClassifierChain(features, tuple(classifiers))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``<category>_score`` for each classifier, and ``rejected``, true if the last score reaches ``threshold``.

    Scores the full text and requires no shuffle. A null or empty text is scored as having no features.
    See `frames` for how duplicate rows, null ids, extra columns and empty tables are handled.
    """
    score_cols = [f"`{classifier.category}_score`" for classifier in chain.links]
    scored = annotate(
        docs,
        partial(_predict, chain),
        ", ".join(f"{column} double" for column in score_cols),
    )
    return scored.withColumn("rejected", col(score_cols[-1]) >= threshold)


def _contains_any_word(words: Sequence[str]) -> Column:
    pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
    return zeroifnull(col("text").rlike(pattern).cast("int"))


def _select_features(
    examples: DataFrame, label_cols: Sequence[str], max_features: int
) -> pa.Array:
    """Select the features most strongly associated with any category, ranked by the G-test."""
    classes = [(name, value) for name in label_cols for value in (1, 0)]
    columns = [f"side_{index}" for index in range(len(classes))]
    totals = examples.agg(
        *[count_if(col(name) == value) for name, value in classes]
    ).first()
    schema = "feature binary, " + ", ".join(f"{column} int" for column in columns)
    counts = map_chunks(examples, partial(_count_features, classes), schema)
    counts = counts.groupBy("feature").agg(
        *[F.sum(column).alias(column) for column in columns]
    )
    g_statistics = [
        _g_statistic(col(pos_col), col(neg_col), pos_total, neg_total)
        for pos_col, neg_col, pos_total, neg_total in zip(
            columns[::2], columns[1::2], totals[::2], totals[1::2]
        )
        if pos_total and neg_total
    ]
    scored = counts.select(
        "feature", array_max(array(lit(0.0), *g_statistics)).alias("evidence")
    )
    candidates = scored.filter(
        (col("evidence") >= _MIN_G) & (length("feature") <= _MAX_FEATURE_BYTES)
    )
    top_features = candidates.orderBy(desc("evidence"), "feature").limit(max_features)
    return top_features.toArrow()["feature"].combine_chunks().cast(pa.large_binary())


def _g_statistic(
    pos_count: Column, neg_count: Column, pos_total: int, neg_total: int
) -> Column:
    pooled_rate = (pos_count + neg_count) / (pos_total + neg_total)
    cells = [
        (pos_count, pos_total * pooled_rate),
        (neg_count, neg_total * pooled_rate),
        (pos_total - pos_count, pos_total * (1 - pooled_rate)),
        (neg_total - neg_count, neg_total * (1 - pooled_rate)),
    ]
    g = 2 * sum(
        zeroifnull(observed * log(try_divide(observed, expected)))
        for observed, expected in cells
    )
    return when(pos_count / pos_total >= _MIN_LIFT * neg_count / neg_total, g)


def _fit_category_classifier(
    category: str,
    texts: np.ndarray,
    features: np.ndarray,
    size: int,
    earlier: np.ndarray,
    truth: np.ndarray,
    used: np.ndarray,
) -> CategoryClassifier:
    """Fit an L2-regularised logistic regression on the examples selected by the ``used`` mask.

    Features are scaled by their log-count ratios (Wang and Manning, 2012), so discriminative ones are penalised least.
    Class weights are balanced: the rare positive examples get the same total weight as the negative ones.
    """
    is_positive = used & truth
    is_negative = used & ~truth
    if not is_positive.any():
        return CategoryClassifier(
            category, np.zeros(size), np.zeros(earlier.shape[1]), -np.inf
        )
    prior = (is_positive.sum() + 1) / (used.sum() + 2)
    pos_counts, neg_counts = (
        np.bincount(features, mask[texts], size) for mask in (is_positive, is_negative)
    )
    scale = np.log1p(pos_counts / prior) - np.log1p(neg_counts / (1 - prior))
    sample_weights = is_positive * (1 - prior) / prior + is_negative

    def build_classifier(params: np.ndarray) -> CategoryClassifier:
        return CategoryClassifier(
            category, params[:size] * scale, params[size:-1], params[-1]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        predictions = build_classifier(params).predict(texts, features, earlier)
        loss = -sample_weights @ np.log(
            np.where(truth, predictions, 1 - predictions) + 1e-300
        )
        errors = (predictions - truth) * sample_weights
        gradient = np.r_[
            np.bincount(features, errors[texts], size) * scale,
            errors @ earlier,
            errors.sum(),
        ]
        return loss + params @ params / 2, gradient + params

    return build_classifier(minimize(objective, size + earlier.shape[1] + 1))


class _WordFeatures:
    """Word features of a chunk: each word, its stems as ``stem*``, and ``stem+`` if two distinct words share a stem."""

    def __init__(self, texts: pa.Array):
        words = Tokens(texts, NON_ALPHANUMERIC, lower=True)
        self._words, vocabulary = factorize(words.values)
        self._texts = offsets_to_segment_ids(words.bounds)
        stems = [
            pc.binary_replace_slice(vocabulary, n, 2**31 - 1, suffix)
            for suffix in "*+"
            for n in _STEM_BYTES
        ]
        self.names = pa.concat_arrays([vocabulary, *stems])

    def pairs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, feature) pairs, given a code for each of ``names``; -1 excludes a feature."""
        codes_by_kind = codes.reshape(1 + 2 * len(_STEM_BYTES), -1)
        has_feature = (codes_by_kind >= 0).any(axis=0)[self._words]
        text_ids, word_ids = np.divmod(
            distinct((self._texts << 32 | self._words)[has_feature]), 1 << 32
        )
        pairs = []
        for kind, feature_by_word in enumerate(codes_by_kind):
            packed = np.sort(
                (text_ids << 32 | feature_by_word[word_ids])[
                    feature_by_word[word_ids] >= 0
                ]
            )
            pairs.append(
                packed[
                    (
                        ~is_run_start(packed)
                        if kind > len(_STEM_BYTES)
                        else is_run_start(packed)
                    )
                ]
            )
        return np.divmod(distinct(np.concatenate(pairs)), 1 << 32)


def _compute_minhash(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's MinHash, which near-duplicates usually share. Texts shorter than a shingle use unigrams."""
    words = Tokens(texts, NON_ALPHANUMERIC, lower=True)
    min_hashes = np.full((2, len(texts)), np.iinfo(np.uint64).max, np.uint64)
    for row, shingle_size in zip(min_hashes, (_MINHASH_SHINGLE_SIZE, 1)):
        starts = words.window_starts(shingle_size)
        np.minimum.at(
            row,
            find_segment_ids(words.bounds, starts),
            words.window_hashes(shingle_size)[starts],
        )
    return [np.where(words.counts >= _MINHASH_SHINGLE_SIZE, *min_hashes).view(np.int64)]


def _count_features(
    sides: Sequence[tuple[str, int]], chunks: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for chunk in chunks:
        word_features = _WordFeatures(chunk["text"])
        codes, names = factorize(word_features.names)
        text_ids, features = word_features.pairs(codes)
        masks = [chunk[name].fill_null(-1).to_numpy() == value for name, value in sides]
        seen = np.flatnonzero(np.bincount(features))
        yield [
            names.take(seen),
            *[
                np.bincount(features[mask[text_ids]], minlength=len(names))[seen]
                for mask in masks
            ],
        ]


def _known_features(known: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_features = _WordFeatures(texts)
    return word_features.pairs(index_in(word_features.names, known))


def _extract_feature_lists(known: pa.Array, texts: pa.Array) -> list[pa.Array]:
    text_ids, feature_ids = _known_features(known, texts)
    return [group_by_segment(feature_ids, text_ids, len(texts))]


def _predict(chain: ClassifierChain, texts: pa.Array) -> list[np.ndarray]:
    text_ids, feature_ids = _known_features(chain.features, texts)
    scores = np.zeros((len(texts), 0))
    for classifier in chain.links:
        scores = np.column_stack(
            [scores, classifier.predict(text_ids, feature_ids, scores)]
        )
    return list(scores.T)
