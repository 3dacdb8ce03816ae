"""NumPy views of Arrow arrays, and vectorised helpers shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat `dtype` array and each value's offset into it. This is the inverse of `to_binary_array`."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value for each segment of `items` between consecutive offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ..., start + count - 1` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of `run_start_mask`, mark every element in a run longer than one."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def splitmix64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 output function, a seeded bijection."""
    mixed = (
        values.astype(np.uint64)
        + (np.atleast_1d(seed).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def hash_to_buckets(
    values: np.ndarray, num_buckets: int, seed: int | np.ndarray = 0
) -> np.ndarray:
    """Hash 64-bit integers uniformly into buckets `0 .. num_buckets - 1`."""
    return (splitmix64(values, seed) % np.uint64(num_buckets)).astype(np.int64)
