"""External-memory construction of suffix and longest common prefix (LCP) arrays by induced sorting.

Based on Nong, Zhang and Chan (SA-IS, 2009) and Bingmann, Fischer and Osipov (eSAIS, 2013). A suffix
is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An S-type suffix preceded
by an L-type suffix is *LMS* (leftmost S-type). Given the sorted LMS suffixes, an ascending pass
induces the order of the L-type suffixes and a descending pass that of the S-type suffixes. The LMS
suffixes are sorted recursively, using a reduced text with one symbol per LMS substring.

Each pass pops all available suffix records from a disk-backed priority queue as a batch and pushes
their predecessors. LCP values are stored in the records and propagated up through the recursion.
All other arrays longer than a block are memory-mapped and filled block by block.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from coverpoint.llm.kernels.external import (
    SuffixQueue,
    block_slices,
    position_dtype,
    allocate_zeros,
)
from coverpoint.llm.kernels.ragged import run_bounds

# Suffix positions, and the LCP of each suffix with the previous one in the list.
Suffixes = tuple[np.ndarray, np.ndarray]

MAX_LCP_LIMIT = np.iinfo(np.int16).max - 1
_RUN_STEPS = 128


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, limit: int, block: int
) -> Suffixes:
    """Return the suffix array and the LCP array, with LCP values capped at `limit`.

    Symbols must be below `alphabet_size`, and `text` must end in a unique 0 sentinel. Memory usage
    scales with `block`.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64), np.zeros(1, np.int16)
    level = _RecursionLevel(text, alphabet_size, limit, block)
    names, n_names = level.name_valleys()
    if n_names < len(names):
        order, lcp = sort_suffixes(names, n_names, limit, block)
    else:
        order = allocate_zeros(n_names, position_dtype(n_names), block)
        lcp = allocate_zeros(n_names, np.int16, block)
        for rows in block_slices(n_names, block):
            order[names[rows]] = np.arange(rows.start, rows.stop)
    return level.induce(level.sorted_valleys(order, lcp), with_prefixes=True)


class _RecursionLevel:
    """The text, suffix types and bucket sizes for one level of the SA-IS recursion.

    In member names, "rising" means S-type, "falling" means L-type and "valley" means LMS.
    """

    def __init__(
        self, text: np.ndarray, alphabet_size: int, limit: int, block: int
    ) -> None:
        self._text = text
        self._alphabet = alphabet_size
        self._limit = limit
        self._block = block
        self._position = position_dtype(len(text))
        self._classify()
        self._find_valleys()

    def _classify(self) -> None:
        """Classify each suffix as S-type or L-type and record its first symbol's run length."""
        text, n = self._text, len(self._text)
        self._rises, self._repeats = allocate_zeros(
            n, bool, self._block
        ), allocate_zeros(n, np.int16, self._block)
        self._rises[-1], run_end = True, n
        for rows in reversed(block_slices(n - 1, self._block)):
            positions = np.arange(rows.start, rows.stop)
            ends = np.where(text[rows] != text[1:][rows], positions, run_end)
            ends = np.minimum.accumulate(ends[::-1])[::-1]
            self._rises[rows] = text[ends] < text[1:][ends]
            self._repeats[rows] = np.minimum(ends - positions + 1, self._limit)
            run_end = ends[0]

    def _find_valleys(self) -> None:
        """Find the LMS positions and count the suffixes of each type by first symbol."""
        n, n_lms = len(self._text), 0
        lms_positions = allocate_zeros(n // 2 + 1, self._position, self._block)
        counts = allocate_zeros(2 * self._alphabet, np.int64, self._block)
        self._n_falling, self._n_rising = counts[::2], counts[1::2]
        self._n_valleys = allocate_zeros(self._alphabet, np.int64, self._block)
        for rows in block_slices(n, self._block):
            np.add.at(
                counts, 2 * self._text[rows].astype(np.int64) + self._rises[rows], 1
            )
            block_lms = self._valleys_among(np.arange(rows.start, rows.stop))
            np.add.at(self._n_valleys, self._text[block_lms], 1)
            lms_positions[n_lms : n_lms + len(block_lms)] = block_lms
            n_lms += len(block_lms)
        self._valleys = lms_positions[:n_lms]

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        return positions.compress(self._rises[positions] & ~self._rises[positions - 1])

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its rank and return the reduced text and its alphabet size."""
        lms_positions = self._valleys
        last = len(self._valleys) - 1
        unsorted = (
            lms_positions[rows]
            for rows in block_slices(len(lms_positions), self._block)
        )
        order, _ = self.induce(
            ((v, np.zeros(len(v), np.int16)) for v in unsorted), False
        )
        # LMS positions are never adjacent, so position // 2 is a unique key.
        lms_index = allocate_zeros(len(order) // 2 + 1, self._position, self._block)
        for rows in block_slices(len(lms_positions), self._block):
            lms_index[lms_positions[rows] >> 1] = np.arange(rows.start, rows.stop)
        names = allocate_zeros(
            len(lms_positions), np.min_scalar_type(last), self._block
        )
        prev_index = last
        name = 0
        for rows in block_slices(len(order), self._block, start=1):
            indices = np.append(
                prev_index, lms_index[self._valleys_among(order[rows]) >> 1]
            )
            starts = lms_positions[indices]
            lengths = lms_positions[np.minimum(indices + 1, last)] - starts + 1
            max_lengths = lengths[1:] * (lengths[1:] == lengths[:-1])
            differs = self._match(starts[1:], starts[:-1], max_lengths) < lengths[1:]
            names[indices[1:]] = name + differs.cumsum()
            prev_index = indices[-1]
            name = name + int(differs.sum())
        return names, name + 1

    def sorted_valleys(
        self, order: np.ndarray, reduced_lcp: np.ndarray
    ) -> Iterator[Suffixes]:
        """Map the reduced text's suffix and LCP arrays back to this text's LMS suffixes."""
        for rows in block_slices(len(order), self._block):
            positions = self._valleys[order[rows]]
            prev_positions = np.append(
                self._valleys[order[rows.start - 1]], positions[:-1]
            )
            known_lcp = self._valleys[order[rows] + reduced_lcp[rows]] - positions
            max_lengths = np.where(
                positions == prev_positions, 0, self._limit - known_lcp
            )
            lcp = known_lcp + self._match(
                positions + known_lcp, prev_positions + known_lcp, max_lengths
            )
            yield positions, np.minimum(lcp, self._limit).astype(np.int16)

    def _match(
        self, a: np.ndarray, b: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each pair of distinct positions, capped at `max_lengths`."""
        lcp = np.zeros(len(a), np.int64)
        active = (max_lengths > 0).nonzero()[0]
        n_matched = 0
        while len(active):
            shifted_text = self._text[n_matched:]
            active = active.compress(shifted_text[a[active]] == shifted_text[b[active]])
            lcp[active] = n_matched = n_matched + 1
            active = active.compress(max_lengths[active] > n_matched)
        return lcp

    def induce(self, lms_suffixes: Iterable[Suffixes], with_prefixes: bool) -> Suffixes:
        """Induce the order of all suffixes from the order of the LMS suffixes."""

        def filter_l_type(positions: np.ndarray, lcp: np.ndarray) -> Suffixes:
            is_l_type = ~self._rises[positions]
            return positions[is_l_type], lcp[is_l_type]

        ascending = self._sweep(
            lms_suffixes, self._n_valleys, self._n_falling, False, with_prefixes
        )
        positions, lcp = self._reversed(
            (filter_l_type(*suffixes) for suffixes in ascending),
            int(self._n_falling.sum()),
        )
        l_suffixes = (
            (positions[rows], lcp[rows])
            for rows in block_slices(len(positions), self._block)
        )
        descending = self._sweep(
            l_suffixes, self._n_falling, self._n_rising, True, with_prefixes
        )
        return self._reversed(descending, len(self._text))

    def _reversed(self, batches: Iterable[Suffixes], n: int) -> Suffixes:
        all_positions = allocate_zeros(n, self._position, self._block)
        all_lcp = allocate_zeros(n + 1, np.int16, self._block)
        start = 0
        for positions, lcp in batches:
            rows = slice(start, start + len(positions))
            all_positions[rows], all_lcp[rows], start = positions, lcp, rows.stop
        return all_positions[::-1], all_lcp[:0:-1]

    def _sweep(
        self,
        seeds: Iterable[Suffixes],
        n_seeds: np.ndarray,
        n_induced: np.ndarray,
        descending: bool,
        with_prefixes: bool,
    ) -> Iterator[Suffixes]:
        """Yield the seeds and the suffixes they induce in order, induced first in each bucket."""
        text = self._text
        direction = -1 if descending else 1
        next_ranks = np.add(
            n_seeds,
            n_induced,
            out=allocate_zeros(self._alphabet, np.int64, self._block),
        )
        queue = SuffixQueue(int(next_ranks.sum()), self._block, self._position)
        np.cumsum(next_ranks[::direction], out=next_ranks[::direction])
        next_ranks -= n_seeds
        for positions, lcp in seeds:
            order, ranks, _, _ = _allocate_bucket_ranks(next_ranks, text[positions])
            queue.push(ranks, positions[order], lcp[order])
        next_ranks -= n_seeds
        next_ranks -= n_induced

        lcp_inducer = _LcpInducer(self._alphabet, self._limit, self._block)
        prev_position = np.array([len(text) - 1])
        while queue:
            positions, lcp = queue.pop()
            if with_prefixes:
                self._join_seams(
                    positions, np.concatenate([prev_position, positions]), lcp
                )
            if self._is_in_runs(positions, descending):
                n_popped = len(positions)
                positions, lcp = self._along_runs(positions, lcp, queue.room())
                queue.skip(len(positions) - n_popped)
            yield positions, lcp
            prev_position = positions[-1:]
            predecessors = positions - 1
            sources = (self._rises[predecessors] == descending).nonzero()[0]
            order, ranks, group_starts, symbols = _allocate_bucket_ranks(
                next_ranks, text[predecessors[sources]]
            )
            sources = sources[order]
            if with_prefixes:
                lcp = lcp_inducer.induce(lcp, sources, group_starts, symbols)
            # Position 0 wraps around to induce the sentinel, the smallest suffix, which has no other source.
            queue.push(ranks, predecessors[sources] % len(text), lcp[: len(sources)])

    def _is_in_runs(self, positions: np.ndarray, descending: bool) -> bool:
        """Check whether these are all induced suffixes of one bucket and induce more into it."""
        symbol = self._text[positions[0]]
        is_induced_in_bucket = (
            symbol == self._text[positions[-1]]
            and self._rises[positions[-1]] == descending
        )
        return is_induced_in_bucket and symbol in self._text[positions - 1]

    def _along_runs(
        self, positions: np.ndarray, lcp: np.ndarray, capacity: int
    ) -> Suffixes:
        """Append the suffixes induced along repeated-symbol runs, avoiding many small queue pops."""
        n_steps = min(capacity // len(positions), _RUN_STEPS)
        candidates = positions - np.arange(n_steps + 1)[:, None]
        is_same_symbol = (
            self._text.take(candidates, mode="wrap") == self._text[positions[0]]
        )
        run_positions = candidates[np.logical_and.accumulate(is_same_symbol)]
        a = run_positions[len(positions) :]
        b = run_positions[len(positions) - 1 : -1]
        known_lcp = np.minimum(self._repeats[a], self._repeats[b])
        induced_lcp = known_lcp + self._match(
            a + known_lcp, b + known_lcp, self._limit - known_lcp
        )
        return run_positions, np.append(lcp, induced_lcp.astype(np.int16))

    def _join_seams(
        self, positions: np.ndarray, prev_positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Set the LCP at each bucket's L/S boundary to the shorter run of the bucket's symbol."""
        boundaries = (lcp == 0).nonzero()[0]
        a = positions[boundaries]
        b = prev_positions[boundaries]
        shorter_run = np.minimum(self._repeats[a], self._repeats[b])
        lcp[boundaries] = shorter_run * (self._text[a] == self._text[b])


def _allocate_bucket_ranks(
    next_ranks: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign each item the next free rank in its symbol's bucket, updating `next_ranks` in place.

    Returns the item indices sorted by symbol, their ranks, the start offset of each symbol's group,
    and the distinct symbols.
    """
    order = symbols.argsort(kind="stable")
    symbols = symbols[order]
    bounds = run_bounds(symbols)
    group_starts = bounds[:-1]
    distinct = symbols[group_starts].astype(np.intp)
    sizes = bounds[1:] - group_starts
    base_ranks = next_ranks[distinct]
    next_ranks[distinct] = base_ranks + sizes
    return (
        order,
        (base_ranks - group_starts).repeat(sizes) + np.arange(len(order)),
        group_starts,
        distinct,
    )


class _LcpInducer:
    """Computes the LCP of bucket neighbors as one plus the minimum LCP between their sources."""

    def __init__(self, alphabet_size: int, limit: int, block: int) -> None:
        self._limit, self._n_seen = limit, 0
        # Sequence numbers start at 1 so that 0 can mean "no suffix seen".
        self._last_source = allocate_zeros(alphabet_size, np.int64, block)
        self._last_with_at_most = np.zeros(limit + 1, np.int64)

    def induce(
        self,
        lcp: np.ndarray,
        sources: np.ndarray,
        group_starts: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Return the LCPs induced by `sources`, which must be grouped by `_allocate_bucket_ranks`."""
        seq_numbers = np.arange(self._n_seen + 1, self._n_seen + 1 + len(lcp))
        min_lcp = np.empty(len(sources), np.int16)
        if len(sources):
            min_lcp[1:] = np.minimum.reduceat(
                np.concatenate([lcp[1:], lcp[:1]]), sources
            )[:-1]
            last_source = self._last_source[symbols]
            prev_batches_min = self._last_with_at_most.searchsorted(
                last_source, side="right"
            )
            batch_min = np.minimum.accumulate(lcp)[sources[group_starts]]
            min_lcp[group_starts] = np.where(
                last_source > 0, np.minimum(prev_batches_min, batch_min), -1
            )
            self._last_source[symbols] = seq_numbers[
                np.maximum.reduceat(sources, group_starts)
            ]
        np.maximum.at(self._last_with_at_most, lcp, seq_numbers)
        np.maximum.accumulate(self._last_with_at_most, out=self._last_with_at_most)
        self._n_seen += len(lcp)
        return np.minimum(min_lcp + 1, self._limit)
