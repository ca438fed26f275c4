"""Shared classifier training utilities: bounded sampling of labelled documents and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, xxhash64

_LBFGS_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-10


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash, returning ``doc_id``, ``label_cols`` and ``text``.

    Labels other than 0 or 1 are treated as missing. Duplicate ids resolve to the maximum label and the minimum
    text. The sampled labels are broadcast, so only the sampled texts are shuffled.
    """
    label_aggs = [
        F.max(when(col(name).cast("int").isin(0, 1), col(name).cast("int"))).alias(name)
        for name in label_cols
    ]
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(*label_aggs)
        .dropna(how="all", subset=list(label_cols))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", *label_cols).agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_iter: int = 200,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Find the minimizer of a smooth convex ``objective`` with L-BFGS. ``objective`` returns its value and gradient."""
    params = np.zeros(size)
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_compute_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return params
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(abs(loss), 1):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return params


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
