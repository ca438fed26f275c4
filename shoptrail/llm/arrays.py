"""NumPy and Arrow helpers for tasks. ``bounds`` always means the n + 1 offsets of n consecutive segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its segment."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_segment_ids(bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, places, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    numbers = np.repeat(starts - bounds[:-1], sizes)
    numbers += np.arange(bounds[-1])
    return numbers


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A code for each value, and the distinct values. Codes count up in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Whether each of the codes from `factorize` is new."""
    return is_run_start(np.maximum.accumulate(codes))


def index_in(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The place of each value in ``known``, or -1."""
    return pc.index_in(values, known).fill_null(-1).to_numpy().astype(np.int64)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the half-open spans of each owner that overlap or touch. Owners hold separate stretches of places."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    owners = owners[order]
    opens = is_run_start(owners)
    opens[1:] |= starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)], owners[opens]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * 0x9E3779B97F4A7C15 + right)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of a string or binary array end to end, and their bounds. A null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def build_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of a list array end to end, and their bounds. A null has no elements."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def build_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def group_by_segment(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.Array:
    """One list for each of ``count`` owners, from values that are sorted by owner."""
    return build_list_array(values, np.searchsorted(owners, np.arange(count + 1)))
