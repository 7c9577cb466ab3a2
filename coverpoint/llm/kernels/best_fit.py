"""Best-fit-decreasing bin packing (Ding et al., "Fewer truncations improve language modeling")."""

from collections import defaultdict

import numpy as np


class WindowCapacityTree:
    """Context windows (bins) indexed by remaining capacity, using a range-maximum segment tree."""

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def add(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` with its remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._n_leaves
        window = self._windows[remaining].pop()
        self._refresh(remaining)
        return window, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._n_leaves + remaining
        self._largest[node] = remaining if self._windows[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and offset assigned to each chunk.

    Lengths must be between 1 and `capacity`. Chunks of equal length are placed in input order.
    """
    windows, offsets = np.empty((2, len(lengths)), dtype=np.int64)
    open_windows = WindowCapacityTree(capacity)
    n_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        windows[chunk_index], offsets[chunk_index] = window, capacity - remaining
        if remaining > length:
            open_windows.add(window, remaining - length)
    return windows, offsets
