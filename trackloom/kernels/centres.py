"""K-means initialisation, assignment and update steps for one block of points."""

from __future__ import annotations

import numpy as np

_POINT_BATCH_SIZE = 4_096
_LOCAL_ITERATIONS = 60
_SAMPLING_STEPS = 5


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    shifted = centres - centres[0]
    half_norms = np.square(shifted).sum(axis=1, keepdims=True) / 2
    ones_and_indices = np.vstack([np.ones(len(centres)), np.arange(len(centres))])
    labels = []
    for batch in np.array_split(points, len(points) // _POINT_BATCH_SIZE + 1):
        # These scores are half the squared distances, minus a term common to all centres.
        scores = half_norms - shifted @ (batch - centres[0]).T
        min_scores = scores.min(axis=0)
        tie_counts, nearest = ones_and_indices @ (
            scores <= min_scores + 1e-12 * (half_norms.max() - min_scores)
        )
        # Compute distances directly for near ties, where rounding in the matrix product could change the result.
        ambiguous = np.flatnonzero(tie_counts != 1)
        nearest[ambiguous] = (
            np.square(batch[ambiguous, None] - centres).sum(axis=2).argmin(axis=1)
        )
        labels.append(nearest.astype(int))
    return np.concatenate(labels)


def assignment_sums(
    points: np.ndarray, centres: np.ndarray, previous_centres: np.ndarray | None = None
) -> np.ndarray:
    """Assign points to their nearest centre and return one row of aggregates per centre.

    The columns are the point count, the number reassigned since `previous_centres`, the sum of squared
    distances to the centre, and the summed offsets from it. Summing offsets instead of raw coordinates
    keeps the mean of identical points exact.
    """
    labels = nearest_centre(points, centres)
    reassigned = labels != (
        labels if previous_centres is None else nearest_centre(points, previous_centres)
    )
    offsets = points.T - centres.T.take(labels, axis=1)
    columns = [None, reassigned, np.einsum("ij,ij->j", offsets, offsets), *offsets]
    return np.column_stack(
        [np.bincount(labels, weights, len(centres)) for weights in columns]
    )


def build_coreset(
    points: np.ndarray, weights: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Summarise weighted points as a coreset of up to roughly `size` (weight, mean) rows.

    Representatives are sampled in rounds, weighted by squared distance from those already selected
    (k-means||; Bahmani et al., 2012). This preserves outliers however many points lie in dense regions.
    """
    labels = np.zeros(len(points), int)
    distances = np.full(len(points), np.inf)
    num_sampled = 0
    for _ in range(_SAMPLING_STEPS):
        sampling_weights = weights * distances if num_sampled else weights
        if not (
            count := min(
                -(-size // _SAMPLING_STEPS), np.count_nonzero(sampling_weights)
            )
        ):
            break
        sample = points[
            np.argsort(-sampling_weights / rng.exponential(size=len(points)))[:count]
        ]
        nearest = nearest_centre(points, sample)
        new_distances = np.square(points - sample[nearest]).sum(axis=1)
        labels = np.where(new_distances < distances, num_sampled + nearest, labels)
        distances = np.minimum(distances, new_distances)
        num_sampled = num_sampled + count
    _, first_rows, labels = np.unique(labels, return_index=True, return_inverse=True)
    return np.column_stack(
        [
            np.bincount(labels, weights),
            _update_centres(points, weights, labels, points[first_rows]),
        ]
    )


def init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose up to k initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    The centres are then refined with Lloyd's algorithm on the weighted points.
    """
    centres = points[rng.choice(len(points), size=1, p=weights / weights.sum())]
    costs = weights * np.square(points - centres).sum(axis=1)
    while len(centres) < k and costs.any():
        candidates = points[rng.choice(len(points), size=4, p=costs / costs.sum())]
        candidate_costs = np.minimum(
            costs, weights * np.square(points - candidates[:, None]).sum(axis=2)
        )
        best = candidate_costs.sum(axis=1).argmin()
        centres = np.vstack([centres, candidates[best]])
        costs = candidate_costs[best]
    labels = None
    for _ in range(_LOCAL_ITERATIONS):
        labels, previous_labels = nearest_centre(points, centres), labels
        if np.array_equal(labels, previous_labels):
            break
        centres = _update_centres(points, weights, labels, centres)
    return centres


def _update_centres(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Recompute each centre as the weighted mean of its points. Weights are row counts, so each is at least 1."""
    offsets = (points - centres[labels]).T * weights
    sums = np.column_stack(
        [np.bincount(labels, values, len(centres)) for values in (weights, *offsets)]
    )
    return centres + sums[:, 1:] / np.maximum(sums[:, :1], 1)
