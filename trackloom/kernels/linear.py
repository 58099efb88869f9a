"""Matrix multiplication, with a deterministic variant and a fast variant."""

from __future__ import annotations

import numpy as np


def fast_product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `rows @ matrix` in column-major layout, which NumPy processes much faster when rows are short."""
    return (matrix.T @ rows.T).T


def ordered_product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `rows @ matrix` in a fixed summation order, so equal rows give bit-identical results at any position."""
    result = np.zeros((matrix.shape[1], len(rows)))
    for column, coefficients in zip(rows.T.copy(), matrix, strict=True):
        result += coefficients[:, None] * column
    return result.T


def squared_distances(
    left: np.ndarray, right: np.ndarray, bias: float = 0.0
) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, offset by `bias` times the squared norms.

    Both inputs are centred on `right[0]`, which keeps rounding error small even far from the origin.
    """
    left, right = left - right[0], right - right[0]
    left_norms, right_norms = (
        np.einsum("ij,ij->i", points, points) * (1 + bias) for points in (left, right)
    )
    augmented_left = np.column_stack([-2 * left, left_norms, np.ones(len(left))])
    return augmented_left @ np.column_stack([right, np.ones(len(right)), right_norms]).T
