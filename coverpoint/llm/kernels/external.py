"""Arrays and a priority queue that spill to disk when they exceed one in-memory block.

Spill files are anonymous and, like Spark's own spills, last only as long as the task. Nothing else
reads them, so a task retried on another executor depends only on its input.
"""

import mmap
import os
import tempfile
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


def position_dtype(n: int) -> type:
    """Return the smallest dtype that can store and add positions below `n` without overflow."""
    return np.int32 if n < 2**30 else np.int64


def create_spill_file() -> BinaryIO:
    """Create an anonymous temporary file in the executor's Spark local directory."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir or None)


def memory_map(file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
    """Memory-map a file as an array that stays valid after the file is closed."""
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


def allocate_zeros(n: int, dtype: DTypeLike, block: int) -> np.ndarray:
    """Allocate a zero-filled array, in memory if it fits in a block and memory-mapped otherwise."""
    if n <= block:
        return np.zeros(n, dtype)
    with create_spill_file() as file:
        file.truncate(n * np.dtype(dtype).itemsize)
        return memory_map(file, dtype)


def block_slices(n: int, block: int, start: int = 0) -> list[slice]:
    return [slice(offset, min(offset + block, n)) for offset in range(start, n, block)]


class SuffixQueue:
    """A disk-backed priority queue of (position, LCP) records with unique ranks below `size`.

    Ranks are popped in order and never pushed below the last popped rank, so only the current page
    of `block` ranks is held in memory. Records for later pages are buffered and appended in bulk to
    their page's region of the spill file. Pages are stored in reverse order, so the file can be
    truncated after each page is read.
    """

    def __init__(self, size: int, block: int, index_dtype: type) -> None:
        self.n_taken = 0
        self._size, self._block = size, block
        self._tuple = np.dtype(
            [("rank", index_dtype), ("position", index_dtype), ("common", np.int16)]
        )
        capacity = min(size, block)
        self._positions = np.empty(capacity, np.int64)
        self._common = np.empty(capacity, np.int16)
        self._is_filled = np.zeros(capacity + 1, dtype=bool)
        self._page_start = 0
        self._buffer: list[np.ndarray] = []
        self._n_buffered = 0
        self._n_spilled = [0] * (size // block + 1)
        self._file = create_spill_file() if size > block else None

    def __bool__(self) -> bool:
        return self.n_taken < self._size

    def push(self, ranks: np.ndarray, positions: np.ndarray, lcp: np.ndarray) -> None:
        slots = ranks - self._page_start
        if self._file and (is_deferred := slots >= self._block).any():
            deferred = is_deferred.nonzero()[0]
            current = (~is_deferred).nonzero()[0]
            self._defer(ranks[deferred], positions[deferred], lcp[deferred])
            slots = slots[current]
            positions = positions[current]
            lcp = lcp[current]
        self._positions[slots], self._common[slots] = positions, lcp
        self._is_filled[slots] = True

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop consecutive records from the page, stopping at the first rank not yet pushed."""
        if self.n_taken == self._page_start + self._block:
            self._turn_page()
        start = self.n_taken - self._page_start
        end = start + int(self._is_filled[start:].argmin())
        self.skip(end - start)
        return self._positions[start:end].copy(), self._common[start:end].copy()

    def room(self) -> int:
        """Return the number of ranks remaining on the current page."""
        return self._page_start + self._block - self.n_taken

    def skip(self, n: int) -> None:
        """Skip the next `n` ranks of the page, whose records the caller has already produced."""
        self.n_taken += n
        if self._file and not self:
            self._file.close()

    def _defer(self, ranks: np.ndarray, positions: np.ndarray, lcp: np.ndarray) -> None:
        records = np.empty(len(ranks), self._tuple)
        records["rank"], records["position"], records["common"] = ranks, positions, lcp
        self._buffer.append(records.view(np.uint8))
        self._n_buffered += len(records)
        if self._n_buffered >= self._block:
            self._spill()

    def _spill(self) -> None:
        records = np.frombuffer(b"".join(self._buffer), self._tuple)
        self._buffer, self._n_buffered = [], 0
        pages = (records["rank"] // self._block).astype(
            np.min_scalar_type(len(self._n_spilled))
        )
        chunks = np.split(
            records.take(pages.argsort(kind="stable")), np.bincount(pages).cumsum()
        )
        for page, chunk in enumerate(chunks):
            if len(chunk):
                self._file.seek(
                    self._offset(page) + self._n_spilled[page] * self._tuple.itemsize
                )
                self._file.write(chunk.view(np.uint8))
                self._n_spilled[page] += len(chunk)

    def _turn_page(self) -> None:
        self._spill()
        self._page_start += self._block
        self._is_filled[:] = False
        page = self._page_start // self._block
        self._file.seek(self._offset(page))
        page_bytes = self._file.read(self._n_spilled[page] * self._tuple.itemsize)
        self._file.truncate(self._offset(page))
        records = np.frombuffer(page_bytes, self._tuple)
        self.push(records["rank"], records["position"], records["common"])

    def _offset(self, page: int) -> int:
        return (len(self._n_spilled) - 1 - page) * self._block * self._tuple.itemsize
