"""Cosine similarity within clusters, for rows of `(id, cluster_id, features)`.

`score_all_pairs` returns every pair, so its output is quadratic in cluster size. For large clusters, prefer
`find_most_similar` and `find_similar_pairs`, which search an index and only materialise matching pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions import vectors
from trackloom.functions.scalars import number
from trackloom.operators.joins import lookup_join
from trackloom.operators.keyed import top_per_key
from trackloom.operators.neighbours import (
    NeighbourIndex,
    SearchSettings,
    RerankSettings,
)
from trackloom.operators.scaling import fit_min_max
from trackloom.session import checkpoint, measured

TILE_ROWS = 1_024
_PAIRS_PER_TASK = 8_000_000
_IS_ZERO_VECTOR = "array_min(embedding) = 0 AND array_max(embedding) = 0"


def scale_features(df: DataFrame, width: int, scale_by: str) -> DataFrame:
    """Min-max scale `features` to [0, 1] per "row" or per "column". Pass "none" to skip scaling."""
    if scale_by == "none":
        return df
    if scale_by == "row":
        return df.withColumn(
            "features", F.expr(vectors.as_array(vectors.row_minmax("features", width)))
        )
    if scale_by != "column":
        raise ValueError(
            f"scaling must be by 'row', 'column' or 'none', not {scale_by!r}"
        )
    feature_columns = [f"_feature{index}" for index in range(width)]
    wide_df = df.selectExpr(
        "*",
        *(f"features[{index}] AS {name}" for index, name in enumerate(feature_columns)),
    )
    scaled_df = fit_min_max(wide_df, feature_columns).transform(wide_df)
    return scaled_df.withColumn("features", F.array(*feature_columns)).drop(
        *feature_columns
    )


def score_all_pairs(
    df: DataFrame, width: int, unique_pairs: bool = False, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Score every ordered pair within each cluster, or only those with `id < other_id` if `unique_pairs` is set.

    Each cluster is hashed into blocks of about `tile_rows` rows, and the join key includes a pair of blocks.
    This limits each key to roughly `tile_rows` squared results and spreads large clusters across tasks.
    """
    # Hash on a checkpointed surrogate id so that duplicate rows can be assigned to different blocks.
    numbered_df = checkpoint(
        df.select(
            "id",
            "cluster_id",
            "features",
            F.monotonically_increasing_id().alias("line"),
        )
    )
    cluster_sizes = checkpoint(numbered_df.groupBy("cluster_id").count())
    pair_count, max_cluster_size = cluster_sizes.selectExpr(
        "coalesce(sum(double(count) * count), 0)", "coalesce(max(count), 0)"
    ).first()
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pair_count / _PAIRS_PER_TASK),
    )
    num_blocks_expr = "1L"
    if max_cluster_size > tile_rows:
        numbered_df = lookup_join(
            numbered_df,
            measured(cluster_sizes.filter(f"count > {tile_rows}")),
            "cluster_id",
            "left",
        )
        num_blocks_expr = f"coalesce(ceil(count / {tile_rows}), 1)"
    replicated_df = numbered_df.selectExpr(
        "*",
        f"{vectors.length(vectors.array_elements('features', width))} AS length",
        f"pmod(xxhash64(line), {num_blocks_expr}) AS own",
        f"explode(sequence(0, {num_blocks_expr} - 1)) AS partner",
    )
    join_keys = ["cluster_id", "first_strip", "second_strip"]
    left_df = replicated_df.selectExpr(
        "cluster_id",
        "own AS first_strip",
        "partner AS second_strip",
        "id",
        "features",
        "length",
    )
    right_df = replicated_df.selectExpr(
        "cluster_id",
        "partner AS first_strip",
        "own AS second_strip",
        "id AS other_id",
        "features AS other_features",
        "length AS other_length",
    )
    # Fix the partition count: AQE sizes partitions by input and would coalesce these small, compute-heavy ones.
    pairs = left_df.repartition(num_partitions, *join_keys).join(
        right_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    cosine_expr = vectors.cosine(
        vectors.array_elements("features", width),
        vectors.array_elements("other_features", width),
        ("length", "other_length"),
    )
    filtered_pairs = pairs.filter("id < other_id") if unique_pairs else pairs
    return filtered_pairs.selectExpr(
        "id", "other_id", "cluster_id", f"{cosine_expr} AS cosine_similarity"
    )


def find_most_similar(df: DataFrame, k: int, cell_rows: int | None = None) -> DataFrame:
    """Return each unique id's `k` most similar other rows in its cluster, breaking ties by the smaller id."""
    points = checkpoint(
        df.selectExpr("id AS unique_id", "cluster_id", "features AS embedding")
    )
    index = NeighbourIndex.build(
        points, SearchSettings(k + 1, "cosine", "cluster_id"), cell_rows
    )
    queries = points.withColumnRenamed("unique_id", "query_id")
    # A zero vector is equally similar to every row in its cluster, so skip the search and take the smallest ids.
    smallest_ids = (
        top_per_key(points.drop("embedding"), ["cluster_id"], ["unique_id"], k + 1)
        .groupBy("cluster_id")
        .agg(F.expr("sort_array(collect_list(unique_id)) AS ids"))
    )
    zero_vector_hits = (
        lookup_join(
            queries.filter(_IS_ZERO_VECTOR).drop("embedding"),
            smallest_ids,
            "cluster_id",
        )
        .selectExpr(
            "*",
            f"posexplode(slice(array_remove(ids, query_id), 1, {k})) AS (place, unique_id)",
        )
        .selectExpr(
            "query_id", "cluster_id", "0D AS distance", "unique_id", "place + 1 AS rank"
        )
    )
    hits = index.nearest(queries.filter(f"NOT ({_IS_ZERO_VECTOR})"), RerankSettings(k))
    return _hits_to_pairs(hits.unionByName(zero_vector_hits), "rank")


def find_similar_pairs(
    df: DataFrame, min_similarity: float, cell_rows: int | None = None
) -> DataFrame:
    """Return each within-cluster pair of unique ids once if its similarity meets the positive `min_similarity`."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    points = df.selectExpr(
        "id AS unique_id", "cluster_id", "features AS embedding"
    ).filter(f"NOT ({_IS_ZERO_VECTOR})")
    index = NeighbourIndex.build(
        points, SearchSettings(None, "cosine", "cluster_id"), cell_rows
    )
    # Unit vectors with cosine similarity c have squared distance 2 - 2c. The exact threshold is applied afterwards.
    queries = index.points.withColumnRenamed("unique_id", "query_id")
    candidates = index.within(
        queries, 2 - 2 * min_similarity + 1e-9, larger_ids_only=True
    )
    return _hits_to_pairs(candidates).filter(
        f"cosine_similarity >= {number(min_similarity)}"
    )


def _hits_to_pairs(hits: DataFrame, *extra_columns: str) -> DataFrame:
    return hits.selectExpr(
        "query_id AS id",
        "unique_id AS other_id",
        "cluster_id",
        *extra_columns,
        "0 - distance AS cosine_similarity",
    )
