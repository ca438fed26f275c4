"""NumPy implementation of a log-bilinear trigram model (Mnih and Hinton, 2007) over a fixed set of symbols.

The embeddings of the two context symbols are multiplied by their position matrices and summed into a predicted vector.
A symbol's score is the dot product of that vector and its output embedding, plus a bias and its log unigram frequency.
"""

from __future__ import annotations

import numpy as np

from shoptrail.llm.fitting import sigmoid

_LEARNING_RATE = 0.1
_NOISE_SAMPLES = 8
# Number of tokens that share noise samples, so that the samples can be scored with matrix multiplications.
_GROUP_TOKENS = 32
_STEP_TOKENS = 128 * _GROUP_TOKENS
# Initial value of Adagrad's squared-gradient accumulator, which keeps the first updates small.
_INITIAL_ACCUMULATOR = 4.0
_NORMALISER_BATCH = 256


class LogBilinear:
    """``state`` has one row per input symbol, output symbol and position matrix row. Its left half holds the
    weights, with the bias in the last column, and its right half holds their Adagrad squared-gradient accumulators.
    """

    def __init__(self, unigram: np.ndarray, state: np.ndarray):
        self.unigram = unigram
        self.state = state.astype(np.float32)

    @classmethod
    def untrained(cls, unigram: np.ndarray, dimensions: int) -> LogBilinear:
        """Create a model that predicts the unigram distribution for every context."""
        state = np.zeros((2 * len(unigram) + 2 * dimensions, 2 * dimensions + 2))
        state[: len(unigram), :dimensions] = np.random.default_rng(0).normal(
            0, 0.1, (len(unigram), dimensions)
        )
        state[2 * len(unigram) :, :dimensions] = np.tile(np.eye(dimensions), (2, 1))
        state[:, dimensions + 1 :] = _INITIAL_ACCUMULATOR
        return cls(unigram, state)

    def learn(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one shuffled epoch of noise-contrastive estimation (Mnih and Teh, 2012) with unigram noise."""
        weights, stored_accumulators = np.hsplit(self.state, 2)
        accumulators = stored_accumulators.copy()
        order = np.resize(
            rng.permutation(len(trigrams)),
            -(-len(trigrams) // _GROUP_TOKENS) * _GROUP_TOKENS,
        )
        noise = rng.choice(
            len(self.unigram),
            (len(order) // _GROUP_TOKENS, _NOISE_SAMPLES),
            p=self.unigram,
        )
        for start in range(0, len(order), _STEP_TOKENS):
            groups = slice(
                start // _GROUP_TOKENS, (start + _STEP_TOKENS) // _GROUP_TOKENS
            )
            gradient = self.gradient(
                trigrams.take(order[start : start + _STEP_TOKENS], axis=0),
                noise[groups],
            )
            accumulators += gradient * gradient
            weights -= _LEARNING_RATE * gradient / np.sqrt(accumulators)
        stored_accumulators[:] = accumulators

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the gradient of the NCE loss, which contrasts each token with its group's ``noise`` symbols."""
        inputs, outputs, positions = self._parts()
        context, predicted = self._predict(trigrams)
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        target_emb = outputs.take(trigrams[:, 2], axis=0)
        noise_emb = outputs.take(noise, axis=0)
        log_noise_ratio = np.float32(np.log(noise.shape[1]))
        target_error = (
            sigmoid(np.einsum("ij,ij->i", predicted, target_emb) - log_noise_ratio)[
                :, None
            ]
            - 1
        )
        noise_error = sigmoid(grouped @ noise_emb.transpose(0, 2, 1) - log_noise_ratio)

        grad_predicted = (
            target_error * target_emb
            + (noise_error @ noise_emb).reshape(target_emb.shape)
        )[:, :-1]
        gradient = np.zeros((len(self.state), outputs.shape[1]), np.float32)
        grad_input, grad_output, grad_position = np.split(
            gradient, [len(inputs), 2 * len(inputs)]
        )
        grad_input[:, :-1] = sum_rows_by_symbol(
            trigrams[:, :2], grad_predicted @ positions.T, len(inputs)
        )
        grad_output += sum_rows_by_symbol(
            trigrams[:, 2], target_error * predicted, len(inputs)
        )
        grad_output += sum_rows_by_symbol(
            noise, noise_error.transpose(0, 2, 1) @ grouped, len(inputs)
        )
        grad_position[:, :-1] = context.T @ grad_predicted
        return gradient

    def log_normalisers(self) -> np.ndarray:
        """Return the log of the exact softmax denominator for every two-symbol context.

        A score is a sum of one term per context position, so its exponential factorizes, and the sums over all
        symbols for all contexts reduce to a matrix multiplication.
        """
        inputs, outputs, positions = (part.astype(float) for part in self._parts())
        first_matrix, second_matrix = np.split(positions, 2)
        second_scores = inputs @ second_matrix @ outputs[:, :-1].T
        second_scores += outputs[:, -1] + np.log(self.unigram)
        second_max = _exp_shifted_inplace(second_scores)
        table = np.empty(second_scores.shape, np.float32)
        for start in range(0, len(table), _NORMALISER_BATCH):
            rows = slice(start, start + _NORMALISER_BATCH)
            first_scores = inputs[rows] @ first_matrix @ outputs[:, :-1].T
            table[rows] = _exp_shifted_inplace(first_scores) + second_max.T
            table[rows] += np.log(first_scores @ second_scores.T)
        return table

    def log_probabilities(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each trigram's last symbol, given the first two."""
        _, outputs, _ = self._parts()
        scores = (
            np.log(self.unigram)[trigrams[:, 2]]
            - log_normalisers[trigrams[:, 0], trigrams[:, 1]]
        )
        for start in range(0, len(trigrams), _STEP_TOKENS):
            batch = trigrams[start : start + _STEP_TOKENS]
            target_emb = outputs.take(batch[:, 2], axis=0)
            scores[start : start + _STEP_TOKENS] += np.einsum(
                "ij,ij->i", self._predict(batch)[1], target_emb
            )
        return scores

    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        num_symbols = len(self.unigram)
        weights = self.state[:, : self.state.shape[1] // 2]
        return (
            weights[:num_symbols, :-1],
            weights[num_symbols : 2 * num_symbols],
            weights[2 * num_symbols :, :-1],
        )

    def _predict(self, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predicted vector with a 1 appended for the bias."""
        inputs, outputs, positions = self._parts()
        context = inputs.take(trigrams[:, :2], axis=0).reshape(len(trigrams), -1)
        predicted = np.ones((len(trigrams), outputs.shape[1]), np.float32)
        predicted[:, :-1] = context @ positions
        return context, predicted


def _exp_shifted_inplace(scores: np.ndarray) -> np.ndarray:
    """Replace ``scores`` with ``exp(scores - row_max)`` in place and return the row maxima."""
    row_max = scores.max(axis=1, keepdims=True)
    np.exp(np.subtract(scores, row_max, out=scores), out=scores)
    return row_max


def sum_rows_by_symbol(
    symbols: np.ndarray, vectors: np.ndarray, size: int
) -> np.ndarray:
    """Sum ``vectors`` by their corresponding symbol (scatter-add), returning one row for each of ``size`` symbols."""
    vectors = np.ascontiguousarray(vectors, np.float32).reshape(symbols.size, -1)
    # Viewing each pair of floats as one complex number gives the same sums with half as many scatter-adds.
    packed = vectors if vectors.shape[1] % 2 else vectors.view(np.complex64)
    sums = np.zeros((size, packed.shape[1]), packed.dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(symbols.ravel(), axis=0)
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), packed.ravel())
    return sums.view(np.float32)
