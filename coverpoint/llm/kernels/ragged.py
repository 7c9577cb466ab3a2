"""Ragged arrays: variable-length lists stored as a flat array plus their offsets (`bounds`)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd number closest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the integer sum of each list, or 0 for an empty list."""
    return np.diff(lengths_to_bounds(values)[bounds])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def chain(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with one more value."""
    combined = hashes * HASH_MULTIPLIER
    combined ^= combined >> np.uint64(29)
    combined += values
    return combined


def to_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Expose each list's raw bytes as an Arrow binary value, without copying the data."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def chunk_by_bytes(strings: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of whole strings, each exceeding `n_bytes` by at most one string."""
    bounds = run_bounds(to_flat_bytes(strings)[1][:-1] // n_bytes).tolist()
    return map(slice, bounds, bounds[1:])
