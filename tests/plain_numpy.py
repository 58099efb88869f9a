"""Single-machine NumPy reference implementations for validating the distributed models."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tests.support import run_sql
from trackloom.plans.features_sql import COMPLETE_ROWS


class Tracks(NamedTuple):
    """Complete feature rows ordered by `unique_id`, and their audio feature matrix."""

    rows: list[dict]
    sound: np.ndarray


def load_complete_tracks(data_dir: str) -> Tracks:
    rows = run_sql(f"{COMPLETE_ROWS} ORDER BY unique_id", data_dir).to_pylist()
    return Tracks(rows, np.array([row["sound"] for row in rows]))


def column(rows, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    return np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes]
    ), singular_values**2 / (len(points) - 1)


def squared_distances_to_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(points - centre).sum(axis=1) for centre in centres]
    )


def run_lloyd(
    points: np.ndarray, centres: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(iterations):
        labels, previous_centres = (
            squared_distances_to_centres(points, centres).argmin(axis=1),
            centres,
        )
        centres = np.array(
            [
                points[labels == n].mean(axis=0) if n in labels else centre
                for n, centre in enumerate(centres)
            ]
        )
        if np.array_equal(centres, previous_centres):
            break
    return labels, centres


def best_inertia(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    runs = (
        run_lloyd(points, rng.choice(unique_points, k, replace=False), 100)[1]
        for _ in range(10)
    )
    return min(
        squared_distances_to_centres(points, centres).min(axis=1).sum()
        for centres in runs
    )


def best_kmeans_plus_plus_inertia(points: np.ndarray, k: int, iterations: int) -> float:
    """Return the lowest inertia of ten runs, each initialised with k-means++ on all points."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centres = []
        distances = np.full(len(points), 1e300)
        while len(centres) < k:
            centres.append(
                points[rng.choice(len(points), p=distances / distances.sum())]
            )
            distances = np.minimum(
                distances, squared_distances_to_centres(points, centres[-1:])[:, 0]
            )
        inertias.append(
            squared_distances_to_centres(
                points, run_lloyd(points, np.array(centres), iterations)[1]
            )
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def silhouette_scores(
    points: np.ndarray, labels: np.ndarray, count_self: bool = False
) -> np.ndarray:
    """Return each point's silhouette score. `count_self` includes self-distances, as when sampling with replacement."""
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    coordinates, scores = points.T.copy(), []
    for point, cluster_id in zip(points, cluster_ids, strict=True):
        distance_sums = np.bincount(
            cluster_ids, np.sqrt(np.square(coordinates - point[:, None]).sum(axis=0))
        )
        a = distance_sums[cluster_id] / max(sizes[cluster_id] - 1 + count_self, 1)
        b = np.delete(distance_sums / sizes, cluster_id).min()
        scores.append(
            (b - a) / max(a, b) if sizes[cluster_id] > 1 and max(a, b) else 0.0
        )
    return np.array(scores)


def apply_layers(layers, inputs: np.ndarray) -> np.ndarray:
    """Run a forward pass through layer rows with `activation`, `weights` and `bias` fields.

    Supports complex values for complex-step differentiation.
    """
    for layer in layers:
        pre_activations = inputs @ np.array(layer["weights"]).T + layer["bias"]
        if layer["activation"] == "sigmoid":
            inputs = (1 + np.tanh(pre_activations / 2)) / 2
        else:
            inputs = (
                pre_activations * (pre_activations.real > 0)
                if layer["activation"] == "relu"
                else pre_activations
            )
    return inputs


def assert_clusters_converged(points: np.ndarray, labels: np.ndarray, k: int) -> float:
    """Check cluster numbering and convergence, and return the inertia. Points must be sorted by ID."""
    assert list(dict.fromkeys(labels)) == list(range(k))
    distances = squared_distances_to_centres(
        points, [points[labels == n].mean(axis=0) for n in range(k)]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    return distances[np.arange(len(points)), labels].sum()
