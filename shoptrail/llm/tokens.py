"""Vectorized tokenization of a chunk of texts into words or lines, operating on UTF-8 bytes."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from shoptrail.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    factorize,
    is_first_occurrence,
    flatten_bytes,
    flatten_lists,
    group_by_segment,
    offsets_to_segment_ids,
    hash_pair,
    concat_ranges,
    find_segment_ids,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SENTENCE_ENDS = b".!?\"')"
# Half-open ranges of word indices, relative to the start of each text.
SPANS_TYPE = "array<struct<start: long, end: long>>"
BYTE_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "markup": b"+/=@[\\]^_`{}~",
    "control": bytes(byte for byte in [*range(32), 127] if byte not in WHITESPACE),
    "continuation": bytes(range(0x80, 0xC0)),
}


class Tokens:
    """Tokens produced by splitting each text on separator bytes, indexed across the whole chunk.

    ``starts`` and ``ends`` are byte offsets into ``data``; ``bounds`` holds the token offsets of each text.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        self.data, self.text_bounds = flatten_bytes(texts)
        is_token_byte = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_token = np.zeros(len(is_token_byte) + 1, bool)
        continues_token[1:-1] = is_token_byte[1:] & is_token_byte[:-1]
        continues_token[self.text_bounds] = False
        self.starts = np.flatnonzero(is_token_byte > continues_token[:-1])
        self.ends = np.flatnonzero(is_token_byte > continues_token[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        token_bytes = self.data.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        self.values = build_binary_array(
            token_bytes, sizes_to_offsets(self.ends - self.starts)
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` tokens that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash the window of ``length`` tokens starting at each token. Only hashes at `window_starts` are valid."""
        token_ids, vocabulary = factorize(self.values)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
        )[token_ids]
        hashed_length = 1
        while step := min(hashed_length, length - hashed_length):
            hashes = hash_pair(hashes, np.roll(hashes, -step))
            hashed_length = hashed_length + step
        return hashes

    def repeats_earlier(self) -> np.ndarray:
        """Return a mask of the tokens that duplicate an earlier token in the same text."""
        token_ids, vocabulary = factorize(self.values)
        return ~is_first_occurrence(
            factorize(
                offsets_to_segment_ids(self.bounds) * len(vocabulary) + token_ids
            )[0]
        )

    def repeated_windows(
        self, max_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start indices and counts of n-grams repeated within a text, for n from 1 to ``max_length``."""
        token_ids, vocabulary = factorize(self.values)
        starts = np.arange(len(token_ids))
        codes = offsets_to_segment_ids(self.bounds)
        text_ends = self.bounds[1:][codes]
        for offset in range(max_length):
            valid_indices = np.flatnonzero(starts + offset < text_ends[starts])
            starts = starts[valid_indices]
            codes, _ = factorize(
                codes[valid_indices] * len(vocabulary) + token_ids[starts + offset]
            )
            occurrences = np.bincount(codes)[codes]
            repeated_indices = np.flatnonzero(occurrences > 1)
            starts = starts[repeated_indices]
            codes = codes[repeated_indices]
            yield starts, occurrences[repeated_indices]

    def count_byte_classes(self, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Count the bytes in each of the `BYTE_CLASSES` for the segments beginning at ``starts``.

        No byte in any of these classes may occur before the first segment.
        """
        class_lookup = np.zeros(256, np.uint8)
        for class_id, class_bytes in enumerate(BYTE_CLASSES.values(), 1):
            class_lookup[list(class_bytes)] = class_id
        class_ids = np.frombuffer(self.data.translate(class_lookup.tobytes()), np.uint8)
        positions = np.flatnonzero(class_ids > 0)
        bins = (
            find_segment_ids(starts, positions) * len(BYTE_CLASSES)
            + class_ids[positions]
            - 1
        )
        counts = np.bincount(bins, minlength=len(starts) * len(BYTE_CLASSES))
        return dict(zip(BYTE_CLASSES, counts.reshape(-1, len(BYTE_CLASSES)).T))

    def ends_sentence(self, token_indices: np.ndarray) -> np.ndarray:
        return np.isin(
            np.frombuffer(self.data, np.uint8)[self.ends[token_indices] - 1],
            list(SENTENCE_ENDS),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given sorted, disjoint token spans removed, keeping the surrounding separators."""
        byte_starts = self.starts[starts]
        byte_ends = self.ends[ends - 1]
        remaining_bytes = b"".join(
            self.data[low:high]
            for low, high in zip(
                [0, *byte_ends.tolist()], [*byte_starts.tolist(), None]
            )
        )
        removed_before = sizes_to_offsets(byte_ends - byte_starts)[
            np.searchsorted(byte_starts, self.text_bounds)
        ]
        return build_binary_array(
            remaining_bytes, self.text_bounds - removed_before
        ).view(pa.large_string())


class Lines:
    """Lines that contain at least one word. ``word_bounds`` holds the word offsets of each line."""

    def __init__(self, texts: pa.Array, words: Tokens):
        lines = Tokens(texts, b"\n")
        first_word_indices = np.searchsorted(words.starts, lines.starts)
        has_words = first_word_indices < np.searchsorted(words.starts, lines.ends)
        self.starts = lines.starts[has_words]
        self.sizes = (lines.ends - lines.starts)[has_words]
        self.repeats_earlier = lines.repeats_earlier()[has_words]
        self.word_bounds = np.append(first_word_indices[has_words], len(words.starts))
        self.ends_sentence = words.ends_sentence(self.word_bounds[1:] - 1)
        self.bounds = np.searchsorted(self.starts, words.text_bounds)


def get_covered_tokens(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the token indices covered by windows of ``length`` tokens at ``starts``, which must be sorted."""
    return concat_ranges(
        starts, np.minimum(np.diff(starts, append=starts[-1:] + length), length)
    )


def to_spans(
    starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted chunk-level token ranges to one `SPANS_TYPE` value per text."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return group_by_segment(spans, doc_indices, len(offsets) - 1)


def from_spans(spans: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Convert per-text spans to chunk-level start and end token indices. Inverse of `to_spans`."""
    flat_spans, span_offsets = flatten_lists(spans)
    return tuple(
        endpoints.to_numpy() + offsets[offsets_to_segment_ids(span_offsets)]
        for endpoints in flat_spans.flatten()
    )
