"""Suffix arrays and FM-indexes over one chunk of symbols."""

from __future__ import annotations

import math

import numpy as np

from shoptrail.llm.arrays import sizes_to_offsets, is_run_start


def build_suffix_array(symbols: np.ndarray, depth: float = math.inf) -> np.ndarray:
    """Build the suffix array of non-negative ``symbols``, sorting suffixes by at least their first ``depth`` symbols.

    Uses prefix doubling and re-sorts only the groups that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    position_bits = size.bit_length()
    prefix_length = (63 - position_bits) // symbol_bits
    keys = np.zeros(size, np.int64)
    unsorted_indices = np.arange(size)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: max(size - offset, 0)] |= symbols[offset:] + 1
    keys = np.sort(keys << position_bits | unsorted_indices)
    keys, suffix_array = keys >> position_bits, keys & ((1 << position_bits) - 1)
    ranks = np.zeros(size + 1, np.int64)
    while unsorted_indices.size and prefix_length < depth:
        is_group_start = is_run_start(keys)
        ranks[suffix_array[unsorted_indices]] = (
            np.maximum.accumulate(unsorted_indices * is_group_start) + 1
        )
        unsorted_indices = unsorted_indices[
            np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        ]
        positions = suffix_array[unsorted_indices]
        keys = (
            ranks[positions] * (size + 1)
            + ranks[np.minimum(positions + prefix_length, size)]
        )
        sort_order = np.argsort(keys, kind="stable")
        keys, suffix_array[unsorted_indices] = keys[sort_order], positions[sort_order]
        prefix_length *= 2
    return suffix_array


class _BitVector:
    """Packed bit vector that supports rank queries using cumulative popcounts per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        shifted_words = self._words[positions >> 6] >> (positions & 63).astype(
            np.uint64
        )
        return (shifted_words & 1).astype(bool), self._ones[
            (positions >> 6) + 1
        ] - np.bitwise_count(shifted_words)


class FmIndex:
    """FM-index for counting and locating phrases in a sequence of positive symbols (Ferragina and Manzini, 2000).

    The Burrows-Wheeler transform is stored as a wavelet matrix with one bit vector per level, least significant
    bit first. This puts the leaves in symbol order, so following a row's ranks through all levels performs one
    LF-mapping step. The suffix array is sampled at every ``sample_rate``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_rate == 0
        self._rows = len(terminated)
        self._sampled = _BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = terminated[suffix_array - 1]
        for level in range(int(terminated.max()).bit_length()):
            is_set = (bwt & (1 << level)) != 0
            self._levels.append(_BitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range of suffixes starting with each phrase, given as a slice of ``symbols``."""
        row_ranges = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active_phrases = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            current_symbols = symbols[
                starts[active_phrases] + lengths[active_phrases] - step
            ]
            low, high = row_ranges[:, active_phrases] = self._step_back(
                row_ranges[:, active_phrases], current_symbols
            )
            active_phrases = active_phrases[
                (low < high) & (lengths[active_phrases] > step)
            ]
        return row_ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by applying the LF mapping until it reaches a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while pending.size:
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            rows = self._step_back(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply one LF-mapping step to ``rows``, prepending ``symbols`` (by default, each row's BWT symbol)."""
        for level, bit_vector in enumerate(self._levels):
            row_bits, ranks = bit_vector.read(rows)
            rows = np.where(
                row_bits if symbols is None else symbols >> level & 1,
                bit_vector.zeros + ranks,
                rows - ranks,
            )
        return rows
