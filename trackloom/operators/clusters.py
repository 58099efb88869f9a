"""Evaluate and refine an existing clustering of `(unique_id, cluster, embedding)` rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions import vectors
from trackloom.kernels.centres import nearest_centre
from trackloom.operators.blocks import RowBlocks
from trackloom.operators.evaluation import apply_matrix_udf
from trackloom.operators.joins import lookup_join
from trackloom.operators.keyed import first_per_key
from trackloom.operators.kmeans import run_lloyd_step
from trackloom.operators.neighbours import NeighbourIndex, SearchSettings
from trackloom.schemas import DEFAULT_SEED
from trackloom.session import measured, create_small_dataframe

MAX_INLINE_CENTRES = 2_048


def compute_cluster_stats(df: DataFrame, dim: int) -> DataFrame:
    """Compute each non-null cluster's `size`, mean `centre` and `inertia` in a single aggregation."""
    elements = vectors.array_elements("embedding", dim)
    # Clamp the mean so that identical values average to exactly that value despite floating-point rounding.
    centre_expr = vectors.as_array(
        [f"least(greatest(avg({expr}), min({expr})), max({expr}))" for expr in elements]
    )
    inertia_expr = (
        "count(*) * (" + " + ".join(f"var_pop({expr})" for expr in elements) + ")"
    )
    agg_exprs = (
        "count(*) AS size",
        f"{centre_expr} AS centre",
        f"{inertia_expr} AS inertia",
    )
    return (
        df.filter("cluster IS NOT NULL").groupBy("cluster").agg(*map(F.expr, agg_exprs))
    )


def with_nearest_other_centre(
    df: DataFrame,
    vector: vectors.Vector,
    centres: DataFrame,
    max_inline: int = MAX_INLINE_CENTRES,
) -> DataFrame:
    """Add the `nearest_cluster` other than the row's own, and its `distance`. Ties go to the lower cluster id.

    Up to `max_inline` centres are captured in the UDF closure. Larger sets use a nearest-neighbour join.
    """
    local_centres = _collect_centres_if_small(centres, max_inline)
    if local_centres is None:
        candidates = df.join(
            _find_nearest_by_join(df, vector, centres, 2), "unique_id"
        ).filter("nearest_cluster != cluster")
        return first_per_key(candidates, ["unique_id"], ["distance", "nearest_cluster"])
    labels, centre_matrix = local_centres

    def find_nearest_other(values: np.ndarray) -> np.ndarray:
        distances = np.column_stack(
            [np.square(values[:, 1:] - centre).sum(axis=1) for centre in centre_matrix]
        )
        distances[values[:, :1] == labels] = np.inf
        return np.column_stack(
            [labels[distances.argmin(axis=1)], distances.min(axis=1)]
        )

    with_nearest = df.withColumn(
        "_nearest", apply_matrix_udf(find_nearest_other, ["cluster", *vector])
    ).filter(F.lit(len(labels) > 1))
    return with_nearest.selectExpr(
        "* EXCEPT (_nearest)",
        "int(_nearest[0]) AS nearest_cluster",
        "_nearest[1] AS distance",
    )


def refine_clusters(
    df: DataFrame, dim: int, iterations: int = 20, max_inline: int = MAX_INLINE_CENTRES
) -> DataFrame:
    """Run Lloyd iterations from the existing cluster means and return `(unique_id, old_cluster, cluster, distance)`.

    Rows with a null cluster are included. Cluster ids are preserved, and a cluster that becomes empty keeps its
    centre. `distance` is the squared distance to the centre after its final update.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    vector = vectors.array_elements("embedding", dim)
    points = df.selectExpr("unique_id", "cluster AS old_cluster", "embedding")
    centres = compute_cluster_stats(df, dim).select("cluster", "centre")
    local_centres = _collect_centres_if_small(centres, max_inline)
    if local_centres is None:
        assigned, centres = _run_lloyd_by_join(points, vector, centres, iterations)
    else:
        assigned, centres = _run_lloyd_on_blocks(
            points, vector, *local_centres, iterations
        )
    distance_expr = vectors.squared_l2(vector, vectors.array_elements("centre", dim))
    return lookup_join(assigned, centres, "cluster").selectExpr(
        "unique_id", "old_cluster", "cluster", f"{distance_expr} AS distance"
    )


def _collect_centres_if_small(
    centres: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Collect the cluster ids in ascending order and their centres, or return None if there are more than `limit`."""
    rows = sorted(centres.select("cluster", "centre").limit(limit + 1).collect())
    if len(rows) > limit:
        return None
    return np.array([row.cluster for row in rows]), np.array(
        [row.centre for row in rows]
    )


def _find_nearest_by_join(
    df: DataFrame, vector: vectors.Vector, centres: DataFrame, num_neighbours: int
) -> DataFrame:
    points = centres.selectExpr("cluster AS unique_id", "centre AS embedding")
    index = NeighbourIndex.build(points, SearchSettings(num_neighbours))
    neighbours = index.nearest(
        df.selectExpr(
            "unique_id AS query_id", f"{vectors.as_array(vector)} AS embedding"
        )
    )
    return neighbours.selectExpr(
        "query_id AS unique_id", "unique_id AS nearest_cluster", "distance"
    )


def _run_lloyd_on_blocks(
    points: DataFrame,
    vector: vectors.Vector,
    labels: np.ndarray,
    centres: np.ndarray,
    iterations: int,
) -> tuple[DataFrame, DataFrame]:
    k, previous_centres = len(labels), centres
    with RowBlocks(points, "unique_id", vector, DEFAULT_SEED) as blocks:
        for iteration in range(iterations if k else 0):
            step = run_lloyd_step(blocks, {k: centres}, {k: previous_centres})[k]
            previous_centres, centres = centres, step.means
            if iteration and not step.moved_rows:
                break
    label_col = apply_matrix_udf(
        lambda values: labels[nearest_centre(values, previous_centres), None], vector
    )
    assigned = points.filter(F.lit(k > 0)).select(
        "*", F.explode(label_col.cast("array<int>")).alias("cluster")
    )
    centre_rows = list(zip(labels.tolist(), centres, strict=True))
    return assigned, create_small_dataframe(
        points.sparkSession, centre_rows, "cluster int, centre array<double>"
    )


def _run_lloyd_by_join(
    points: DataFrame, vector: vectors.Vector, centres: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    for _ in range(iterations):
        nearest = _find_nearest_by_join(points, vector, centres, 1).selectExpr(
            "unique_id", "nearest_cluster AS cluster"
        )
        assigned = points.join(nearest, "unique_id")
        means = compute_cluster_stats(assigned, len(vector)).selectExpr(
            "cluster", "centre AS mean"
        )
        centre_updates = measured(centres.join(means, "cluster", "left"))
        centres = centre_updates.selectExpr(
            "cluster", "coalesce(mean, centre) AS centre"
        )
        if centre_updates.filter("mean != centre").isEmpty():
            break
    return assigned, centres
