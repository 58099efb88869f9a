"""Conversion and memory management helpers for Arrow list columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix. `dtype=None` preserves the input type."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(lists.flatten().to_numpy(), dtype).reshape(len(lists), -1)


def to_lists(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group `values` into `num_rows` lists by row index. `row_indices` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def release_memory() -> None:
    """Release freed Arrow and NumPy buffers to the OS, so a reused Python worker does not stay at peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
