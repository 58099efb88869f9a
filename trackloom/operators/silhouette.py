"""Silhouette scores: how much closer a row is to its own cluster than to the nearest other, from -1 to 1.

The score is `(b - a) / max(a, b)`, where `a` is the row's mean distance to the rest of its cluster and `b`
is its smallest mean distance to another cluster. It is 0 for singleton clusters or when both distances
are 0. The result is empty if there are fewer than two clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions import vectors
from trackloom.kernels.arrow import to_matrix
from trackloom.kernels.linear import squared_distances
from trackloom.operators.clusters import (
    MAX_INLINE_CENTRES,
    compute_cluster_stats,
    with_nearest_other_centre,
)
from trackloom.operators.joins import lookup_join
from trackloom.session import checkpoint, measured

STRIP_ROWS = 8_192
_ROWS_PER_CHUNK = 192
_SILHOUETTE_EXPR = "coalesce(try_divide(b - a, greatest(a, b)), 0D) AS silhouette"


def compute_squared_silhouette(
    df: DataFrame, width: int, max_inline: int = MAX_INLINE_CENTRES
) -> DataFrame:
    """Compute each row's squared Euclidean silhouette and `nearest_cluster` in linear time.

    The mean squared distance to a cluster equals the squared distance to its centre plus its variance.
    Appending the standard deviation to each centre as an extra dimension makes that a single squared distance.
    """
    clustered_df = df.filter("cluster IS NOT NULL").select(
        "unique_id", "cluster", "embedding"
    )
    cluster_stats = measured(compute_cluster_stats(clustered_df, width))
    augmented_centres = cluster_stats.selectExpr(
        "cluster", "array_append(centre, sqrt(inertia / size)) AS centre"
    )
    element_exprs = vectors.array_elements("embedding", width)
    centre_distance_expr = vectors.squared_l2(
        element_exprs, vectors.array_elements("centre", width)
    )
    return (
        lookup_join(
            with_nearest_other_centre(
                clustered_df, [*element_exprs, "0D"], augmented_centres, max_inline
            ),
            cluster_stats,
            "cluster",
        )
        .selectExpr(
            "*",
            f"try_divide(size * {centre_distance_expr} + inertia, size - 1) AS a",
            "distance AS b",
        )
        .selectExpr("unique_id", "cluster", "nearest_cluster", _SILHOUETTE_EXPR)
    )


def compute_euclidean_silhouette(
    sample_df: DataFrame, strip_rows: int = STRIP_ROWS
) -> DataFrame:
    """Compute each cluster's `sample_rows` and mean `silhouette` using Euclidean distance.

    The square root requires all pairwise distances, so the cost is quadratic and the input should be a
    sample. Rows are deduplicated into weighted points and hashed into blocks. Each pair of blocks (a tile)
    is reduced within one task to a sum per point and cluster, so point pairs are never materialised as rows.
    """
    deduplicated_df = sample_df.groupBy("cluster", "embedding").agg(
        F.expr("count(*) AS weight")
    )
    points = checkpoint(
        deduplicated_df.withColumn("point", F.monotonically_increasing_id())
    )
    num_points = points.count()
    parallelism = sample_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        1,
        math.ceil(num_points / strip_rows),
        min(math.ceil(math.sqrt(2 * parallelism)), num_points // 1_024),
    )
    replicated_df = points.selectExpr(
        "*",
        f"int(pmod(xxhash64(point), {num_blocks})) AS own",
        f"explode(sequence(0, {num_blocks - 1})) AS partner",
    )
    query_df = replicated_df.selectExpr(
        "*", "true AS is_scored", f"own * {num_blocks} + partner AS tile"
    )
    reference_df = replicated_df.selectExpr(
        "*", "false AS is_scored", f"partner * {num_blocks} + own AS tile"
    )
    tiles = query_df.union(reference_df).repartitionById(
        max(min(num_blocks**2, parallelism), num_blocks**2 // 16), "tile"
    )
    distance_sums = tiles.groupBy("tile").applyInArrow(
        _sum_distances_by_cluster,
        "point bigint, cluster int, weight bigint, other int, other_rows bigint, distance double",
    )
    return (
        distance_sums.groupBy("point", "cluster", "weight", "other")
        .agg(
            F.expr("sum(distance) AS distance"), F.expr("sum(other_rows) AS other_rows")
        )
        .groupBy("point", "cluster", "weight")
        .agg(
            F.expr(
                "max(try_divide(distance, other_rows - 1)) FILTER (WHERE other = cluster) AS a"
            ),
            F.expr("min(distance / other_rows) FILTER (WHERE other != cluster) AS b"),
        )
        .filter("b IS NOT NULL")
        .selectExpr("cluster", "weight", _SILHOUETTE_EXPR)
        .groupBy("cluster")
        .agg(
            F.expr("sum(weight) AS sample_rows"),
            F.expr("sum(weight * silhouette) / sum(weight) AS silhouette"),
        )
    )


def _sum_distances_by_cluster(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the weighted distances from each query point to each cluster's reference points within one tile."""
    tile = pa.Table.from_batches(batches)
    is_scored = tile["is_scored"].to_numpy()
    points = to_matrix(tile["embedding"])
    clusters = tile["cluster"].to_numpy()
    weights = tile["weight"].to_numpy()
    queries = tile.filter(is_scored).select(["point", "cluster", "weight"])
    if not queries.num_rows:
        return
    chunks = np.array_split(
        points[is_scored], math.ceil(queries.num_rows / _ROWS_PER_CHUNK)
    )
    for cluster in np.unique(clusters[~is_scored]):
        cluster_mask = ~is_scored & (clusters == cluster)
        ref_points, ref_weights = points[cluster_mask], weights[cluster_mask].astype(
            float
        )
        distance_sums = [
            np.sqrt(np.abs(squared_distances(chunk, ref_points))) @ ref_weights
            for chunk in chunks
        ]
        yield from (
            queries.append_column("other", pa.array(np.full(queries.num_rows, cluster)))
            .append_column(
                "other_rows",
                pa.array(np.full(queries.num_rows, weights[cluster_mask].sum())),
            )
            .append_column("distance", pa.array(np.concatenate(distance_sums)))
            .to_batches()
        )
