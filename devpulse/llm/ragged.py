"""Ragged arrays: variable-length rows in a flat NumPy array, for vectorized text processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + sizes[i])`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose total size exceeds ``limit`` by at most one row."""
    batch_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(sizes)]))


def to_contiguous_array(
    column: pa.Array | pa.ChunkedArray, data_type: pa.DataType
) -> pa.Array:
    """Cast ``column`` to ``data_type`` and combine any chunks into a single array."""
    column = column.cast(data_type)
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True, eq=False)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[ArrayLike], dtype: DTypeLike = np.int64) -> Ragged:
        """Build a ragged array from one sequence per row."""
        values = np.concatenate(
            [np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe"
        )
        return cls(values, sizes_to_offsets([len(row) for row in rows]))

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build a ragged array from an Arrow column of integer lists."""
        lists = to_contiguous_array(column, pa.large_list(pa.int64()))
        offsets = lists.offsets.to_numpy()
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def from_bytes(cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> Ragged:
        """Build a ragged array from a binary or string column, viewing its bytes as ``dtype``."""
        rows = to_contiguous_array(column, pa.large_binary())
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array, which avoids per-element serialization in Spark."""
        parts = self.offsets * self.values.itemsize, np.ascontiguousarray(self.values)
        buffers = [None, *map(pa.py_buffer, parts)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def like(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and new ``values``."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by ``mask``, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def sum(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.zeros(len(self), weights.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(weights, self.starts[non_empty])
        return totals

    def ended_by(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def distinct(self) -> Ragged:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.like(self.values.copy())
        for start, end in pairwise(self.offsets.tolist()):
            sorted_rows.values[start:end].sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])
