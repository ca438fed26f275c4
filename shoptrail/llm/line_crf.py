"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's emission score is linear in its own features and those of the previous and next lines. A transition matrix
models the dependency between adjacent labels (Lafferty, McCallum and Pereira, 2001).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, xxhash64

from shoptrail.llm.arrays import (
    sizes_to_offsets,
    factorize,
    is_first_occurrence,
    build_list_array,
    offsets_to_segment_ids,
    is_run_start,
)
from shoptrail.llm.fitting import sample_labelled_docs, minimize, sigmoid
from shoptrail.llm.frames import annotate
from shoptrail.llm.tokens import Lines, Tokens, get_covered_tokens

_TRAINING_CHAIN_LINES = 16
_SHORT_WORD_BYTES = 3
_REPEAT_WINDOW = 4


@dataclass(frozen=True)
class LineModel:
    """CRF parameters. ``weights`` has one column each for the previous, current and next line. Label 1 means good."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def evidence(
        self, scaled_features: np.ndarray, non_initial: np.ndarray
    ) -> np.ndarray:
        """Return each line's emission log-odds of being good. ``non_initial`` indexes lines that have a predecessor."""
        as_previous, as_current, as_next = (scaled_features @ self.weights).T
        emissions = as_current + self.bias
        emissions[non_initial] += as_previous[non_initial - 1]
        emissions[non_initial - 1] += as_next[non_initial]
        return emissions


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    max_lines: int = 100_000,
) -> LineModel:
    """Fit the model on up to ``max_lines`` lines from up to ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Lines inherit their document's label. Documents are concatenated in hash order and split into fixed-length
    chains, so the model also sees transitions between good and bad lines. Null labels are ignored. With no training
    examples, every line is equally likely to be good or bad.
    """
    sample = sample_labelled_docs(
        docs, labels.select("doc_id", col(label).alias("good")), ["good"], max_examples
    )
    lines = (
        annotate(sample, _extract_feature_lists, "lines array<array<float>>")
        .select(
            xxhash64("doc_id").alias("turn"),
            "good",
            posexplode("lines").alias("line", "features"),
        )
        .orderBy("turn", "line")
        .limit(max_lines)
        .toArrow()
    )
    num_features = _extract_line_features(pa.array([""]))[0].shape[1]
    features = (
        lines["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_lines(features.astype(float), lines["good"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``line_scores``, the probability that each non-blank line is good, and ``score``, their length-weighted mean.

    Uses the full text and no other column, and requires no shuffle. A null or blank text has no lines and scores 0.
    See `frames` for how duplicate rows, null ids, extra columns and empty input are handled.
    """
    return annotate(
        docs, partial(_score_chunk, model), "score double, line_scores array<float>"
    )


def fit_lines(features: np.ndarray, labels: np.ndarray) -> LineModel:
    """Fit the CRF to consecutive lines by maximizing the L2-regularized conditional likelihood."""
    num_lines, num_features = features.shape
    mean = features.sum(axis=0) / max(num_lines, 1)
    std = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(num_lines, 1)) + 0.01
    scaled = (features - mean) / std
    offsets = np.append(np.arange(0, num_lines, _TRAINING_CHAIN_LINES), num_lines)
    non_initial = _get_non_initial_indices(offsets)
    observed_transitions = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def build_model(params: np.ndarray) -> LineModel:
        return LineModel(
            mean,
            std,
            params[:-5].reshape(num_features, 3),
            params[-5],
            params[-4:].reshape(2, 2),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        emissions = model.evidence(scaled, non_initial)
        transitions = model.transitions.ravel()
        forward, backward, log_partition = forward_backward(
            emissions, model.transitions, offsets
        )
        prev_logits = forward[non_initial - 1, None]
        curr_logits = (emissions + backward)[non_initial, None]
        pair_scores = (
            transitions + prev_logits * [0, 0, 1, 1] + curr_logits * [0, 1, 0, 1]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=1, keepdims=True))
        expected_transitions = (
            pair_scores / pair_scores.sum(axis=1, keepdims=True)
        ).sum(axis=0)

        errors = np.zeros((num_lines, 3))
        errors[:, 1] = residuals = sigmoid(forward + backward) - labels
        errors[non_initial - 1, 0], errors[non_initial, 2] = (
            residuals[non_initial],
            residuals[non_initial - 1],
        )
        loss = log_partition - emissions @ labels - transitions @ observed_transitions
        gradient = np.r_[
            (scaled.T @ errors).ravel(),
            residuals.sum(),
            expected_transitions - observed_transitions,
        ]
        return loss + params @ params / 2, gradient + params

    return build_model(minimize(objective, 3 * num_features + 5, tolerance=1e-5))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return all chains' forward and backward messages as log-odds, and the sum of their log partition functions.

    A line's marginal is the sigmoid of the sum of its two messages. Each step is vectorized across all chains.
    """
    (bad_bad, bad_good), (good_bad, good_good) = transitions
    forward = emissions.copy()
    backward = np.zeros(len(emissions))
    log_partition = 0.0
    non_empty = np.diff(offsets) > 0
    first = offsets[:-1][non_empty]
    last = offsets[1:][non_empty] - 1
    fwd_idx = first
    bwd_idx = last
    remaining = last - first
    while (active := remaining > 0).any():
        fwd_idx = fwd_idx[active] + 1
        bwd_idx = bwd_idx[active] - 1
        remaining = remaining[active] - 1
        prev_msg = forward[fwd_idx - 1]
        next_msg = emissions[bwd_idx + 1] + backward[bwd_idx + 1]
        bad_score = np.logaddexp(bad_bad, prev_msg + good_bad)
        forward[fwd_idx] += np.logaddexp(bad_good, prev_msg + good_good) - bad_score
        backward[bwd_idx] = np.logaddexp(good_bad, good_good + next_msg) - np.logaddexp(
            bad_bad, bad_good + next_msg
        )
        log_partition += bad_score.sum()
    return forward, backward, log_partition + np.logaddexp(0, forward[last]).sum()


def _get_non_initial_indices(offsets: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~is_run_start(offsets_to_segment_ids(offsets)))


def _extract_line_features(texts: pa.Array) -> tuple[np.ndarray, Lines]:
    """Extract language-independent surface features for each line."""
    words = Tokens(texts)
    lines = Lines(texts, words)
    word_counts = np.diff(lines.word_bounds)
    word_sizes = words.ends - words.starts
    word_ids, vocabulary = factorize(words.values)
    line_word_ids, _ = factorize(
        offsets_to_segment_ids(lines.word_bounds) * len(vocabulary) + word_ids
    )
    *_, (repeated, _) = words.repeated_windows(_REPEAT_WINDOW)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[lines.word_bounds]) / word_counts

    ratios = [
        *(
            byte_counts / lines.sizes
            for byte_counts in words.count_byte_classes(lines.starts).values()
        ),
        mean_over_words(word_sizes <= _SHORT_WORD_BYTES),
        mean_over_words(~is_first_occurrence(line_word_ids)),
        mean_over_words(~is_run_start(line_word_ids)),
        np.diff(
            np.searchsorted(
                get_covered_tokens(repeated, _REPEAT_WINDOW), lines.word_bounds
            )
        )
        / word_counts,
    ]
    log_length = np.log(word_counts)
    # Weight by length, since a ratio is more informative in a long line than in a short one.
    weighted_ratios = [ratio * log_length for ratio in ratios]
    other_features = [
        log_length,
        np.log(mean_over_words(word_sizes)),
        lines.ends_sentence,
        lines.repeats_earlier,
    ]
    return (
        np.column_stack([*ratios, *weighted_ratios, *other_features]).astype(
            np.float32
        ),
        lines,
    )


def _extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
    features, lines = _extract_line_features(texts)
    return [
        build_list_array(
            build_list_array(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            ),
            lines.bounds,
        )
    ]


def _score_chunk(model: LineModel, texts: pa.Array) -> list:
    features, lines = _extract_line_features(texts)
    emissions = model.evidence(
        (features - model.centre) / model.spread, _get_non_initial_indices(lines.bounds)
    )
    forward, backward, _ = forward_backward(emissions, model.transitions, lines.bounds)
    probs = sigmoid(forward + backward)
    doc_idx = offsets_to_segment_ids(lines.bounds)
    good_bytes, all_bytes = (
        np.bincount(doc_idx, weight, len(texts))
        for weight in (probs * lines.sizes, lines.sizes)
    )
    return [
        good_bytes / np.maximum(all_bytes, 1),
        build_list_array(probs.astype(np.float32), lines.bounds),
    ]
