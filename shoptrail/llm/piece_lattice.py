"""Segment a batch of words into pieces using a lattice built from a suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import sizes_to_offsets, flatten_bytes, concat_ranges
from shoptrail.llm.piece_model import PieceModel
from shoptrail.llm.suffixes import build_suffix_array

# Sentinel appended to each word. It is outside the Unicode range, so no piece can match across it.
_WORD_END = 0x110000
# BPE segments are relaxed together in vectorized steps up to this depth, then finished one at a time.
_VECTORIZED_DEPTH = 64


def encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened piece ids of all words and the per-word offsets."""
    codepoints = np.frombuffer(
        flatten_bytes(words)[0].decode().encode("utf-32-le"), "<u4"
    )
    word_ends = np.cumsum(pc.utf8_length(words.view(pa.large_string())).to_numpy())
    codepoints = np.insert(codepoints, word_ends, _WORD_END)
    lattice = _Lattice(model, codepoints)
    starts, pieces = lattice.path(
        lattice.relax_by_merges() if model.merges else lattice.relax_by_score()
    )

    first_codepoints = codepoints[starts]
    is_unknown = pieces == model.unknown
    is_word_end = first_codepoints == _WORD_END
    is_unknown &= ~is_word_end
    id_counts = 1 - is_word_end
    if model.byte_pieces is None:
        id_counts[1:] -= is_unknown[1:] & is_unknown[:-1]
        ids = np.repeat(pieces, id_counts)
    else:
        id_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], first_codepoints[is_unknown], "right"
        )
        fallback_bytes = (
            first_codepoints[is_unknown].tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(pieces, id_counts)
        ids[np.repeat(is_unknown, id_counts)] = model.byte_pieces[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
    return ids.astype(np.int32), np.append(0, np.cumsum(id_counts)[is_word_end])


class _Lattice:
    """Segmentation lattice with one edge per piece occurrence.

    The edges ending at position p are ``edges[bounds[p] : bounds[p + 1]]``, longest first. A cut point is a position
    that no edge spans; the segments between cut points are independent.
    """

    def __init__(self, model: PieceModel, codepoints: np.ndarray):
        self._model = model
        starts, pieces = _find_piece_occurrences(model, codepoints)
        if model.merges and model.is_user_defined.any():
            starts, pieces = _reserve_user_defined(model, starts, pieces)
        lengths = model.lengths[pieces]
        is_known = np.zeros(len(codepoints), bool)
        is_known[starts[lengths == 1]] = True
        unknown_starts = np.flatnonzero(~is_known)

        piece_bits = len(model.lengths).bit_length()
        length_bits = model.spellings.shape[1].bit_length()

        def pack_keys(
            start: np.ndarray, length: np.ndarray | int, piece: np.ndarray | int
        ) -> np.ndarray:
            return ((start + length + 1 << length_bits) - length) << piece_bits | piece

        keys = np.sort(
            np.append(
                pack_keys(starts, lengths, pieces),
                pack_keys(unknown_starts, 1, model.unknown),
            )
        )
        self._edges = keys & (1 << piece_bits) - 1
        self._bounds = sizes_to_offsets(np.bincount(keys >> piece_bits + length_bits))
        positions = np.arange(len(codepoints) + 1)
        earliest_start = positions[1:] - model.lengths[self._edges[self._bounds[1:-1]]]
        self._is_cut = np.append(
            np.minimum.accumulate(earliest_start[::-1])[::-1] == positions[:-1], True
        )

    def relax_by_score(self) -> np.ndarray:
        """Return the last piece of the highest-scoring path to each position (Viterbi)."""
        model, size = self._model, len(self._is_cut)
        last_piece = np.zeros(size, np.int64)
        path_scores = np.zeros(size)
        for ends in self._by_depth():
            counts = self._bounds[ends + 1] - self._bounds[ends]
            pieces = self._edges[concat_ranges(self._bounds[ends], counts)]
            offsets = sizes_to_offsets(counts)[:-1]
            candidate_scores = (
                path_scores[np.repeat(ends, counts) - model.lengths[pieces]]
                + model.scores[pieces]
            )
            best_scores = np.maximum.reduceat(candidate_scores, offsets)
            best_indices = np.flatnonzero(
                candidate_scores == np.repeat(best_scores, counts)
            )
            last_piece[ends] = pieces[
                best_indices[np.searchsorted(best_indices, offsets)]
            ]
            path_scores[ends] = np.where(self._is_cut[ends], 0, best_scores)
        return last_piece

    def relax_by_merges(self) -> np.ndarray:
        """Return the last piece of the BPE encoding up to each position.

        This is the only incoming edge that can follow the last piece chosen at that edge's start.
        """
        last_piece = np.zeros(len(self._is_cut), np.int64)
        for depth, ends in enumerate(self._by_depth()):
            if depth == _VECTORIZED_DEPTH:
                self._finish_stretches(last_piece, ends)
                break
            edges = self._bounds[ends]
            while ends.size:
                last_piece[ends] = pieces = self._edges[edges]
                starts = ends - self._model.lengths[pieces]
                to_check = np.flatnonzero(
                    ~self._is_cut[starts] & (edges + 1 < self._bounds[ends + 1])
                )
                rejected = to_check[
                    ~self._model.merges.can_follow(
                        last_piece[starts[to_check]], pieces[to_check]
                    )
                ]
                ends, edges = ends[rejected], edges[rejected] + 1
        return last_piece

    def _finish_stretches(self, last_piece: np.ndarray, ends: np.ndarray) -> None:
        """Relax the remaining long segments one at a time.

        These are runs such as "aaaa" in which the same few choices recur, so the results are memoized.
        """
        cache = {}
        for end in ends.tolist():
            while not self._is_cut[end - 1]:
                pieces = self._edges[self._bounds[end] : self._bounds[end + 1]]
                starts = end - self._model.lengths[pieces]
                prev_pieces = np.where(
                    self._is_cut[starts], self._model.unknown, last_piece[starts]
                )
                if (
                    cache_key := (pieces.tobytes(), prev_pieces.tobytes())
                ) not in cache:
                    cache[cache_key] = pieces[
                        self._model.merges.can_follow(prev_pieces, pieces).argmax()
                    ]
                last_piece[end] = cache[cache_key]
                end += 1

    def path(self, last_piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack through ``last_piece`` from every cut point and return the start positions and piece ids."""
        on_path = self._is_cut.copy()
        ends = np.flatnonzero(self._is_cut)[1:]
        while ends.size:
            ends = ends - self._model.lengths[last_piece[ends]]
            ends = ends[~on_path[ends]]
            on_path[ends] = True
        positions = np.flatnonzero(on_path)
        return positions[:-1], last_piece[positions[1:]]

    def _by_depth(self) -> Iterator[np.ndarray]:
        """Yield the first end position of every segment, then the second, and so on."""
        ends = np.flatnonzero(self._is_cut[:-1]) + 1
        while ends.size:
            yield ends
            ends = ends[~self._is_cut[ends]] + 1


def _reserve_user_defined(
    model: PieceModel, starts: np.ndarray, pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select leftmost-longest user-defined pieces, as BPE does before merging, and drop edges that overlap them."""
    ends = starts + model.lengths[pieces]
    candidates = np.flatnonzero(model.is_user_defined[pieces])
    reserved = []
    for edge in candidates[
        np.lexsort((-ends[candidates], starts[candidates]))
    ].tolist():
        if not reserved or starts[edge] >= ends[reserved[-1]]:
            reserved.append(edge)
    keep_mask = np.searchsorted(ends[reserved], starts, "right") == np.searchsorted(
        starts[reserved], ends
    )
    keep_mask[reserved] = True
    return starts[keep_mask], pieces[keep_mask]


def _find_piece_occurrences(
    model: PieceModel, codepoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and id of every piece occurrence, using two binary searches per piece in the suffix array."""
    max_length = model.spellings.shape[1]
    is_present = np.zeros(_WORD_END + 1, bool)
    is_present[codepoints] = True
    code_lookup = np.cumsum(is_present, dtype=np.int32)
    codes = code_lookup[codepoints]
    suffixes = build_suffix_array(codes, max_length)

    # Big-endian codes let suffixes and pieces be compared as byte strings.
    code_dtype = np.min_scalar_type(code_lookup[-1] + 1).newbyteorder(">")
    key_dtype = np.dtype(f"S{max_length * code_dtype.itemsize}")
    prefixes = np.ndarray(
        len(codes),
        key_dtype,
        np.pad(codes, (0, max_length)).astype(code_dtype),
        strides=code_dtype.itemsize,
    )
    is_padding = np.arange(max_length) >= model.lengths[model.searchable, None]
    candidates = np.flatnonzero((is_present[model.spellings] | is_padding).all(axis=1))
    patterns, is_padding = (
        code_lookup[model.spellings[candidates]],
        is_padding[candidates],
    )
    low, high = (
        np.searchsorted(
            prefixes,
            np.where(is_padding, fill, patterns)
            .astype(code_dtype)
            .view(key_dtype)
            .ravel(),
            side,
            suffixes,
        )
        for fill, side in ((0, "left"), (code_lookup[-1] + 1, "right"))
    )
    return suffixes[concat_ranges(low, high - low)], np.repeat(
        model.searchable[candidates], high - low
    )
