"""Euclidean k-means.

MLlib's implementation uses a single initialisation that depends on the partitioning, and fits one k at a time.
This one compares multiple initialisations, produces the same clusters regardless of partitioning, and fits
multiple values of k in the same passes over the table.
"""

from __future__ import annotations

import warnings
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions import vectors
from trackloom.kernels.centres import (
    assignment_sums,
    build_coreset,
    nearest_centre,
    init_centres,
)
from trackloom.operators.blocks import Block, RowBlocks
from trackloom.operators.evaluation import apply_matrix_udf
from trackloom.schemas import DEFAULT_SEED

_NUM_INITS = 10
_SUMMARY_ROWS_PER_CLUSTER = 16


@dataclass(frozen=True)
class Clustering:
    """The centre, size, inertia and mean of each cluster. Clusters are ordered by their minimum row id."""

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    means: np.ndarray

    def assign(self, df: DataFrame, vector: vectors.Vector) -> DataFrame:
        """Add each row's `cluster` label."""
        return with_nearest_centre(df, vector, self.centres)


class LloydStepResult(NamedTuple):
    """Per-cluster statistics from one Lloyd iteration, and the number of reassigned rows."""

    sizes: np.ndarray
    inertias: np.ndarray
    means: np.ndarray
    moved_rows: int


def with_nearest_centre(
    df: DataFrame, vector: vectors.Vector, centres: np.ndarray
) -> DataFrame:
    """Add the index of each row's nearest centre as `cluster`."""
    labels = apply_matrix_udf(
        lambda points: nearest_centre(points, centres)[:, None], vector
    )
    return df.withColumn("cluster", labels[0].cast("int"))


def run_lloyd_step(
    blocks: RowBlocks,
    centres: Mapping[Hashable, np.ndarray],
    prev_centres: Mapping[Hashable, np.ndarray],
) -> dict[Hashable, LloydStepResult]:
    """Run one Lloyd iteration for every set of centres in a single pass. Empty clusters keep their centres."""

    def compute_block_sums(block: Block) -> np.ndarray:
        return np.vstack(
            [
                assignment_sums(block.points, centres[key], prev_centres.get(key))
                for key in centres
            ]
        ).ravel()

    totals = blocks.total(compute_block_sums).reshape(-1, 3 + blocks.width)
    steps = {}
    for key, current_centres in centres.items():
        cluster_sums, totals = np.split(totals, [len(current_centres)])
        sizes, reassigned, inertias = cluster_sums[:, :3].T
        means = current_centres + cluster_sums[:, 3:] / np.maximum(sizes, 1)[:, None]
        steps[key] = LloydStepResult(
            sizes.astype(np.int64), inertias, means, int(reassigned.sum())
        )
    return steps


def with_clusters(
    df: DataFrame, id_column: str, vector: vectors.Vector, k: int, seed: int
) -> DataFrame:
    """Fit k clusters and add each row's `cluster` label."""
    with RowBlocks(df, id_column, vector, seed) as blocks:
        return fit_kmeans(blocks, [k], seed)[k].assign(df, vector)


def fit_kmeans(
    blocks: RowBlocks,
    cluster_counts: Sequence[int],
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.005,
    max_iterations: int = 300,
) -> dict[int, Clustering]:
    """Fit a model for each k. A model has fewer than k clusters only if there are fewer distinct points.

    Candidate initialisations are drawn from a weighted coreset of all rows. The one with the lowest inertia on
    the full table is refined with Lloyd iterations until another would reassign at most a `tolerance` fraction
    of the rows and shift no centre by more than `2 * tolerance` times the RMS distance of rows to their centre.
    A `RuntimeWarning` lists each k that has not converged after `max_iterations`.
    """
    if not blocks.rows:
        empty_centres = np.empty((0, blocks.width))
        return dict.fromkeys(
            cluster_counts,
            Clustering(empty_centres, np.empty(0), np.empty(0), empty_centres),
        )
    centres = _init_centres(blocks, cluster_counts, seed)
    models: dict[int, Clustering] = {}
    prev_centres: dict[int, np.ndarray] = {}
    for _ in range(max_iterations):
        if not centres:
            break
        for k, step in run_lloyd_step(blocks, centres, prev_centres).items():
            if k in prev_centres and _has_converged(
                step, centres[k] - prev_centres.pop(k), tolerance
            ):
                del centres[k]
                continue
            non_empty = step.sizes > 0
            models[k] = Clustering(
                *(
                    arr[non_empty]
                    for arr in (centres[k], step.sizes, step.inertias, step.means)
                )
            )
            centres[k] = step.means[non_empty]
            if len(centres[k]) < k and step.inertias.any():
                centres[k] = np.vstack(
                    [centres[k], _find_farthest_point(blocks, centres[k])]
                )
            else:
                prev_centres[k] = models[k].centres
    if centres:
        message = f"k-means has not settled after {max_iterations} iterations for k in {sorted(centres)}"
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    return _relabel_by_min_id(blocks, models)


def _init_centres(
    blocks: RowBlocks, cluster_counts: Sequence[int], seed: int
) -> dict[int, np.ndarray]:
    size = _SUMMARY_ROWS_PER_CLUSTER * max(cluster_counts)
    row_width = 1 + blocks.width

    def build_block_coreset(block: Block) -> np.ndarray:
        return build_coreset(
            block.points,
            np.ones(len(block.ids)),
            size,
            np.random.default_rng([seed, block.number]),
        )

    def merge_coresets(coresets: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(coresets).reshape(-1, row_width)
        return build_coreset(
            rows[:, 1:], rows[:, 0], 4 * size, np.random.default_rng(seed)
        )

    coreset = blocks.reduce(build_block_coreset, merge_coresets)
    candidates = {
        (k, trial): init_centres(
            coreset[:, 1:], coreset[:, 0], k, np.random.default_rng([seed, k, trial])
        )
        for k in cluster_counts
        for trial in range(_NUM_INITS)
    }
    steps = run_lloyd_step(blocks, candidates, {})
    keys_by_inertia_desc = sorted(steps, key=lambda key: -steps[key].inertias.sum())
    return {k: steps[k, trial].means for k, trial in keys_by_inertia_desc}


def _has_converged(step: LloydStepResult, shifts: np.ndarray, tolerance: float) -> bool:
    num_rows = step.sizes.sum()
    rms_distance = np.sqrt(step.inertias.sum() / num_rows)
    max_shift = np.linalg.norm(shifts, axis=1).max()
    return (
        step.moved_rows <= tolerance * num_rows
        and max_shift <= 2 * tolerance * rms_distance
    )


def _find_farthest_point(blocks: RowBlocks, centres: np.ndarray) -> list[float]:
    """Return the point farthest from its nearest centre, used to reseed an empty cluster."""

    def find_in_block(block: Block) -> list[dict[str, Any]]:
        distances = np.square(
            block.points - centres[nearest_centre(block.points, centres)]
        ).sum(axis=1)
        return [
            {"distance": distances.max(), "point": block.points[distances.argmax()]}
        ]

    return (
        blocks.summarise(find_in_block, "distance double, point array<double>")
        .agg(F.max(F.struct("*")))
        .first()[0]
        .point
    )


def _relabel_by_min_id(
    blocks: RowBlocks, models: Mapping[int, Clustering]
) -> dict[int, Clustering]:
    centres = {k: model.centres for k, model in models.items()}

    def find_min_ids(block: Block) -> Iterator[dict[str, Any]]:
        for k, current_centres in centres.items():
            labels = nearest_centre(block.points, current_centres)
            for cluster in np.unique(labels):
                yield {
                    "k": k,
                    "cluster": cluster,
                    "id": block.ids[labels == cluster].min(),
                }

    min_ids = (
        blocks.summarise(find_min_ids, "k int, cluster int, id bigint")
        .groupBy("k", "cluster")
        .min("id")
        .collect()
    )
    min_ids.sort(key=lambda row: row[2])
    cluster_order = {k: [row.cluster for row in min_ids if row.k == k] for k in models}
    return {
        k: Clustering(*(arr[cluster_order[k]] for arr in astuple(models[k])))
        for k in models
    }
