"""Minimal sparse matrix operations for use on executors."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sorting one entry costs about as much as scanning this many columns of a dense row.
_SORTING_COST = 16
# At or above this many entries, copying whole rows is faster than gathering individual entries.
_BULK_ENTRIES = 2_048


def factorize_ids(ids: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted unique ids and the index of each input id among them."""
    unique_ids = pc.unique(ids).sort()
    return unique_ids, pc.index_in(ids, unique_ids).to_numpy()


class SparseAccumulator:
    """Merges duplicate indices below ``size`` without sorting, in time independent of ``size``."""

    def __init__(self, size: int):
        self._slots = np.zeros(size, np.intp)

    def distinct(self, indices: np.ndarray) -> np.ndarray:
        """Return the unique indices."""
        self._slots[indices] = offsets = np.arange(len(indices))
        return indices[self._slots[indices] == offsets]

    def sums(
        self, indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique indices and the sum of the values for each. Values must be positive."""
        if len(indices) > len(self._slots):
            sums = np.bincount(indices, values)
            return (selected := np.flatnonzero(sums > 0)), sums[selected]
        self._slots[indices] = offsets = np.arange(len(indices))
        slots = self._slots[indices]
        selected = np.flatnonzero(slots == offsets)
        return indices[selected], np.bincount(slots, values)[selected]


class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ):
        order = np.argsort(rows, kind="stable")
        self.rows = rows[order]
        self.columns = columns[order]
        self.values = values[order]
        self.shape = shape
        self._starts = self.rows.searchsorted(np.arange(shape[0] + 1))

    @property
    def sizes(self) -> np.ndarray:
        """The number of stored entries in each row."""
        return np.diff(self._starts)

    def transposed(self) -> "SparseRows":
        """Return the transpose, which is equivalent to this matrix in CSC format."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def row(self, row_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        row_slice = slice(self._starts[row_index], self._starts[row_index + 1])
        return self.columns[row_slice], self.values[row_slice]

    def first_columns(self, row_indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the first ``sizes[i]`` column indices of each row ``row_indices[i]``, concatenated."""
        return self.columns[self._first_entries(row_indices, sizes)]

    def scaled_rows(
        self, row_indices: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated column indices and values of the given rows, scaling each row by its weight."""
        sizes = self._starts[row_indices + 1] - self._starts[row_indices]
        columns, values = self._whole_rows(row_indices, sizes)
        return columns, values * weights.repeat(sizes)

    def weighted_sum(
        self, row_indices: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sum ``scaled_rows``, returning the populated columns, their sums and the contributing row count of each."""
        columns, values = self.scaled_rows(row_indices, weights)
        if len(columns) * _SORTING_COST < self.shape[1]:
            unique_columns, inverse, counts = np.unique(
                columns, return_inverse=True, return_counts=True
            )
            return unique_columns, np.bincount(inverse, values), counts
        counts = np.bincount(columns)
        unique_columns = np.flatnonzero(counts > 0)
        return (
            unique_columns,
            np.bincount(columns, values)[unique_columns],
            counts[unique_columns],
        )

    def dot(
        self, row_indices: np.ndarray, dense: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each given row's dot product with ``dense`` and its count of nonzero terms. Rows must be non-empty."""
        sizes = self._starts[row_indices + 1] - self._starts[row_indices]
        columns, values = self._whole_rows(row_indices, sizes)
        products = values * dense[columns]
        offsets = sizes.cumsum() - sizes
        return np.add.reduceat(products, offsets), np.add.reduceat(
            products != 0, offsets
        )

    def _whole_rows(
        self, row_indices: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        if (nnz := sizes.sum()) < _BULK_ENTRIES:
            entry_indices = self._first_entries(row_indices, sizes)
            return self.columns[entry_indices], self.values[entry_indices]
        row_indices = pa.array(row_indices)
        return tuple(
            np.frombuffer(view.take(row_indices).buffers()[2], dtype, nnz)
            for view, dtype in self._row_bytes
        )

    @cached_property
    def _row_bytes(self) -> list[tuple[pa.Array, np.dtype]]:
        """Binary views of the column indices and values, one element per row, so Arrow can copy each row in bulk."""
        views = []
        for array in (self.columns, self.values):
            buffers = [
                None,
                pa.py_buffer(self._starts.astype(np.int64) * array.itemsize),
                pa.py_buffer(array),
            ]
            views.append(
                (
                    pa.Array.from_buffers(pa.large_binary(), self.shape[0], buffers),
                    array.dtype,
                )
            )
        return views

    def _first_entries(self, row_indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.arange(sizes.sum()) + (
            self._starts[row_indices] + sizes - sizes.cumsum()
        ).repeat(sizes)
