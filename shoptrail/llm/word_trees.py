"""Within-class word prediction with a hierarchical log-bilinear model (Mnih and Hinton, 2009).

Each class has a binary tree, with a leaf for each word that has embeddings and one shared leaf for its other words.
An internal node's logit is the log ratio of its two subtrees' counts, plus the dot product of its vector and the
context. The two branch probabilities sum to 1, so there is no need to normalise over the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shoptrail.llm.arrays import sizes_to_offsets
from shoptrail.llm.fitting import sigmoid
from shoptrail.llm.log_bilinear import sum_rows_by_symbol

_LEARNING_RATE = 0.2
_TOKENS_PER_STEP = 4096
_INITIAL_ACCUMULATOR = 0.1


@dataclass(frozen=True)
class WordTrees:
    """Hierarchical softmax trees, one per word class.

    ``leaves`` holds the leaf id of each symbol, then of each word. An internal node takes the id of the first leaf in
    its right subtree; 0 means no node. ``roots`` is indexed by leaf, and ``children`` and ``log_odds`` by internal
    node. Each ``state`` row holds a leaf's context embedding and then a node's vector, each followed by its Adagrad
    accumulator (sum of squared gradients).
    """

    leaves: np.ndarray
    roots: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray
    state: np.ndarray

    @classmethod
    def untrained(
        cls,
        masses: np.ndarray,
        classes: np.ndarray,
        word_masses: np.ndarray,
        dimensions: int,
    ) -> WordTrees:
        """Initialise trees to the within-class unigram distribution. Each split halves the mass to keep paths short."""
        symbols = np.append(np.arange(len(masses)), classes)
        order = np.argsort(symbols, kind="stable")
        offsets = sizes_to_offsets(np.bincount(symbols))
        residual_masses = masses - np.bincount(classes, word_masses, len(masses))
        cum_mass = np.append(
            0, np.cumsum(np.append(residual_masses, word_masses)[order])
        )

        def find_splits(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            midpoints = np.searchsorted(
                cum_mass, (cum_mass[starts] + cum_mass[ends]) / 2
            )
            return np.where(
                ends - starts > 1, np.clip(midpoints, starts + 1, ends - 1), 0
            )

        children = np.zeros((len(order), 2), np.int32)
        log_odds = np.zeros(len(order), np.float32)
        starts, ends = offsets[:-1], offsets[1:]
        roots = np.repeat(find_splits(starts, ends), ends - starts)
        while (can_split := ends - starts > 1).any():
            starts, ends = starts[can_split], ends[can_split]
            nodes = find_splits(starts, ends)
            children[nodes] = np.column_stack(
                [find_splits(starts, nodes), find_splits(nodes, ends)]
            )
            log_odds[nodes] = np.log(
                (cum_mass[ends] - cum_mass[nodes])
                / (cum_mass[nodes] - cum_mass[starts])
            )
            starts, ends = np.append(starts, nodes), np.append(nodes, ends)

        state = np.zeros((len(order), 2 * dimensions + 2), np.float32)
        state[:, :dimensions] = np.random.default_rng(0).normal(
            0, 0.1, (len(order), dimensions)
        )
        state[:, [dimensions, -1]] = _INITIAL_ACCUMULATOR
        return cls(np.argsort(order), roots, children, log_odds, state)

    def learn(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one Adagrad epoch over shuffled trigrams of leaf ids. Each step updates only the rows it uses."""
        params = self._halves()
        order = rng.permutation(np.flatnonzero(self.roots[trigrams[:, 2]]))
        for start in range(0, len(order), _TOKENS_PER_STEP):
            batch = trigrams.take(order[start : start + _TOKENS_PER_STEP], axis=0)
            tokens, nodes, is_right, contexts, vectors = self._paths(batch)
            errors = (
                sigmoid(
                    self.log_odds.take(nodes) + np.einsum("ij,ij->i", contexts, vectors)
                )
                - is_right
            )[:, None]
            context_grads = sum_rows_by_symbol(tokens, vectors * errors, len(batch))
            _apply_gradients(
                params, 2 * nodes + 1, np.multiply(contexts, errors, out=contexts)
            )
            _apply_gradients(
                params,
                2 * batch[:, :2].ravel(),
                np.hstack([context_grads[:, ::-1], context_grads]),
            )

    def log_gains(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each target leaf's within-class log probability minus its count-based baseline, in nats."""
        gains = np.zeros(len(trigrams))
        rows_with_path = np.flatnonzero(self.roots[trigrams[:, 2]])
        for start in range(0, len(rows_with_path), _TOKENS_PER_STEP):
            batch = rows_with_path[start : start + _TOKENS_PER_STEP]
            tokens, nodes, is_right, contexts, vectors = self._paths(
                trigrams.take(batch, axis=0)
            )
            signs = 1 - 2 * is_right.astype(np.float32)
            sibling_logits = signs * self.log_odds.take(nodes)
            shifts = signs * np.einsum("ij,ij->i", contexts, vectors)
            gains[batch] = np.bincount(
                tokens, _softplus(sibling_logits) - _softplus(sibling_logits + shifts)
            )
        return gains

    def _halves(self) -> np.ndarray:
        """Return a view of ``state`` with leaf n in row 2n and node n in row 2n + 1, contiguous for fast gathers."""
        return self.state.reshape(2 * len(self.state), -1)

    def _paths(self, trigrams: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the trigram index, node id, branch, context and node vector for each node on a target leaf's path.

        The context is the sum of two embeddings, with the first reversed so that word order matters.
        """
        leaves = trigrams[:, 2].copy()
        tokens = np.arange(len(trigrams))
        nodes = self.roots.take(leaves)
        levels = []
        while len(tokens):
            is_right = leaves.take(tokens) >= nodes
            levels.append((tokens, nodes, is_right))
            nodes = self.children.take(2 * nodes + is_right)
            active = np.flatnonzero(nodes > 0)
            tokens = tokens.take(active)
            nodes = nodes.take(active)
        tokens, nodes, is_right = map(np.concatenate, zip(*levels))
        param_rows = 2 * trigrams[:, 0], 2 * trigrams[:, 1], 2 * nodes + 1
        first_embeddings, second_embeddings, vectors = (
            self._halves().take(idx, axis=0)[:, :-1] for idx in param_rows
        )
        return (
            tokens,
            nodes,
            is_right,
            (first_embeddings[:, ::-1] + second_embeddings).take(tokens, axis=0),
            vectors,
        )


def _apply_gradients(
    params: np.ndarray, rows: np.ndarray, gradients: np.ndarray
) -> None:
    # ``codes`` retains only one index per row, which deduplicates the rows without hashing or sorting.
    rows, indices, codes = (
        rows.astype(np.intp),
        np.arange(len(rows), dtype=np.int32),
        np.empty(len(params), np.int32),
    )
    codes[rows] = indices
    unique_rows = rows.compress(codes.take(rows) == indices)
    codes[unique_rows] = indices[: len(unique_rows)]
    row_grads = sum_rows_by_symbol(codes.take(rows), gradients, len(unique_rows))
    row_state = params.take(unique_rows, axis=0)
    row_state[:, -1] += np.einsum("ij,ij->i", row_grads, row_grads) / row_grads.shape[1]
    row_grads *= (_LEARNING_RATE / np.sqrt(row_state[:, -1]))[:, None]
    row_state[:, :-1] -= row_grads
    row_dtype = np.dtype((np.void, params.strides[0]))
    params.view(row_dtype).put(unique_rows, row_state.view(row_dtype))


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))
