"""Block multiplication of a sparse binary matrix, and connected components of the resulting graph."""

import numpy as np

from coverpoint.llm.kernels.ragged import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
)

# CSR layout: the column index of each entry, and the row offsets.
Block = tuple[np.ndarray, np.ndarray]

# Dense multiplication is cheaper for columns that contribute to at least 1 in this many output cells.
_DENSE_CELLS = 256
_STEP_VALUES = 1 << 20


def compute_overlap_counts(left: Block, right: Block) -> np.ndarray:
    """Compute `left @ right.T`, the number of columns shared by each pair of rows."""
    n_left = len(left[1]) - 1
    n_right = len(right[1]) - 1
    distinct, columns = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    left_columns = columns[: len(left[0])]
    right_columns = columns[len(left[0]) :]
    left_rows = owners(left[1])
    right_rows = owners(right[1])
    right_column_nnz = np.bincount(right_columns, minlength=len(distinct))
    n_cells = np.bincount(left_columns, minlength=len(distinct)) * right_column_nnz
    is_dense = n_cells * _DENSE_CELLS >= n_left * n_right
    counts = np.zeros((n_left, n_right), dtype=np.int64)

    dense_indices = np.where(is_dense, is_dense.cumsum() - 1, -1)
    n_dense = int(is_dense.sum())
    chunk_size = max(1, _STEP_VALUES // max(n_left, n_right))
    for offset in range(0, n_dense, chunk_size):
        width = min(chunk_size, n_dense - offset)
        left_dense = _to_dense_slice(
            left_rows, dense_indices[left_columns] - offset, n_left, width
        )
        right_dense = _to_dense_slice(
            right_rows, dense_indices[right_columns] - offset, n_right, width
        )
        counts += (left_dense @ right_dense.T).astype(np.int64)

    sparse_entries = np.flatnonzero(((n_cells > 0) & ~is_dense)[left_columns])
    if len(sparse_entries):
        rows_by_column = right_rows[right_columns.argsort()]
        starts = lengths_to_bounds(right_column_nnz)[left_columns[sparse_entries]]
        n_matches = right_column_nnz[left_columns[sparse_entries]]
        chunk_bounds = run_bounds(n_matches.cumsum() // _STEP_VALUES)
        for chunk in map(slice, chunk_bounds, chunk_bounds[1:]):
            matched_rows = rows_by_column[
                concat_ranges(starts[chunk], n_matches[chunk])
            ]
            flat_indices = (
                left_rows[sparse_entries[chunk]].repeat(n_matches[chunk]) * n_right
                + matched_rows
            )
            counts += np.bincount(flat_indices, minlength=counts.size).reshape(
                counts.shape
            )
    return counts


def _to_dense_slice(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    """Return the entries in columns [0, `width`) as a dense matrix."""
    in_range = (columns >= 0) & (columns < width)
    dense = np.zeros((height, width), dtype=np.float32)
    dense[rows[in_range], columns[in_range]] = 1
    return dense


def block_components(adjacency: np.ndarray, column_offset: int) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component.

    Node IDs start at 0 for rows and at `column_offset` for columns.
    """
    n_rows, n_columns = adjacency.shape
    # Union one edge per row and column first. In a dense block, this leaves few edges to process.
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    src = np.append(rows, adjacency.argmax(axis=0)[columns])
    dst = np.append(adjacency.argmax(axis=1)[rows], columns)
    lowest = _union_components(
        np.arange(column_offset + n_columns), src, column_offset + dst
    )
    src, dst = (adjacency & (lowest[:n_rows, None] != lowest[column_offset:])).nonzero()
    return _union_components(lowest, src, column_offset + dst)


def _union_components(
    lowest: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (is_unmerged := lowest[src] != lowest[dst]).any():
        src = lowest[src[is_unmerged]]
        dst = lowest[dst[is_unmerged]]
        np.minimum.at(lowest, np.maximum(src, dst), np.minimum(src, dst))
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
    return lowest
