"""Minimizer-based segmentation of byte strings: equal windows get segments with the same anchor.

A window's anchor is its minimizer, the minimum hash of its shorter fixed-length substrings.
Consecutive windows usually share an anchor and are grouped into one segment.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from coverpoint.llm.kernels.external import (
    block_slices,
    memory_map,
    create_spill_file,
    allocate_zeros,
)
from coverpoint.llm.kernels.induced_sort import sort_suffixes
from coverpoint.llm.kernels.ragged import (
    to_flat_bytes,
    chain,
    concat_ranges,
    run_bounds,
)

_END, _SEPARATOR, _FIRST_BYTE = range(3)


def split_into_segments(
    strings: pa.Array, window: int, anchor_length: int
) -> dict[str, np.ndarray]:
    """Split strings into segments that cover each window exactly once.

    Returns each segment's `row`, `start`, `length`, `anchor`, `digest` and `is_periodic` flag.
    Only a segment flagged `is_periodic` can contain two equal windows.
    """
    data, bounds = to_flat_bytes(strings)
    n_candidates = window - anchor_length + 1
    hashes = chain(
        _rolling_reduce(data.astype(np.uint64), anchor_length, chain), np.uint64(0)
    )
    anchors = _rolling_reduce(hashes, n_candidates, np.minimum)

    breakpoints = np.union1d(run_bounds(anchors), bounds)
    rows = bounds.searchsorted(breakpoints[:-1], side="right") - 1
    ends = np.minimum(breakpoints[1:], bounds[rows + 1] - window + 1)
    # Periodic text produces long runs of one anchor, so split runs to cap the segment length.
    n_parts = -(-np.maximum(ends - breakpoints[:-1], 0) // n_candidates)
    rows = rows.repeat(n_parts)
    ends = ends.repeat(n_parts)
    starts = breakpoints[:-1].repeat(n_parts) + concat_ranges(0, n_parts) * n_candidates
    stops = np.minimum(ends, starts + n_candidates) + window - 1
    raw_bytes = data.tobytes()
    segments = [
        raw_bytes[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return {
        "row": rows,
        "start": starts - bounds[rows],
        "length": stops - starts,
        "anchor": anchors[starts].view(np.int64),
        "digest": np.fromiter(map(xxh3_64_intdigest, segments), np.uint64).view(
            np.int64
        ),
        "is_periodic": np.array(
            [_has_repeated_core(s, window) for s in segments], dtype=bool
        ),
    }


def _has_repeated_core(segment: bytes, window: int) -> bool:
    """Check whether the core, the overlap of all windows in the segment, occurs more than once.

    This is a necessary condition for the segment to contain two equal windows.
    """
    core = segment[len(segment) - window : window]
    return segment.find(core) != segment.rfind(core)


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. The last step may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


class Shard:
    """Byte strings concatenated on disk, with repeated windows flagged using a suffix array."""

    def __init__(self, batches: Iterable[pa.Array], window: int, block: int) -> None:
        with create_spill_file() as file:
            for strings in batches:
                data, bounds = to_flat_bytes(strings)
                file.write(
                    np.insert(data + np.uint16(_FIRST_BYTE), bounds[1:], _SEPARATOR)
                )
            file.write(np.uint16(_END))
            text = memory_map(file, np.uint16)
        suffix_array, lcp = sort_suffixes(text, _FIRST_BYTE + 256, window, block)
        self._window, self._n_read = window, 0
        self._repeats = allocate_zeros(len(text), bool, block)
        for rows in block_slices(len(text), block):
            ranks = rows.start + np.flatnonzero(lcp[rows] == window)
            self._repeats[suffix_array[ranks]] = self._repeats[
                suffix_array[ranks - 1]
            ] = True

    def next_spans(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and length of each run of repeated windows in the next batch."""
        starts = self._n_read + np.cumsum(lengths + 1) - (lengths + 1)
        is_repeat = self._repeats[self._n_read : starts[-1] + lengths[-1] + 1].copy()
        starts, self._n_read = starts - self._n_read, self._n_read + len(is_repeat)
        # Discard matches that include a separator, since they extend past the end of the string.
        n_windows = lengths - self._window + 1
        is_repeat[concat_ranges(starts + n_windows, lengths + 1 - n_windows)] = False
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        rows = starts.searchsorted(run_starts, side="right") - 1
        return rows, run_starts - starts[rows], run_ends - run_starts + self._window - 1
