"""NumPy and Arrow array helpers shared by the operators' tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0, and hash sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=prefix_sums.dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View each sliding 8-byte window as a little-endian uint64. The last seven offsets have no full window."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the segments of an array as an Arrow binary array without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string array with no nulls. Inverse of :func:`binary_array`."""
    if not len(strings):
        return np.zeros(0, np.uint8), lengths_to_bounds([])
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def list_array(values: ArrayLike | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
