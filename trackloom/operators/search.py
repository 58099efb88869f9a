"""Vector validation and single-scan nearest-neighbour search for one seed vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trackloom.functions import vectors
from trackloom.schemas import EMBEDDING_WIDTH


def filter_valid_vectors(df: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """Keep rows whose `embedding` consists of exactly `width` finite values."""
    return df.filter(f"{vectors.vector_validation_error('embedding', width)} IS NULL")


def validate_for_index(
    df: DataFrame, width: int = EMBEDDING_WIDTH
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with valid float32 embeddings, cast to float32, and the unmodified rejects with a `reason`."""
    validated_df = df.selectExpr(
        "*", f"{vectors.vector_validation_error('embedding', width, 'float')} AS reason"
    )
    valid_df = validated_df.filter("reason IS NULL").drop("reason", "year_encoded")
    float32_df = valid_df.withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    )
    return float32_df, validated_df.filter("reason IS NOT NULL")


def infer_embedding_width(df: DataFrame) -> int:
    """Return the most common length among non-empty embeddings, or 1 if there are none."""
    width_counts = (
        df.selectExpr("size(embedding) AS width")
        .filter("width > 0")
        .groupBy("width")
        .count()
    )
    return (width_counts.orderBy(F.desc("count"), "width").first() or [1])[0]


def repartition_by_cluster(df: DataFrame) -> DataFrame:
    """Rebalance and sort by cluster to enable file skipping on read. Large clusters are split across partitions."""
    return df.hint("rebalance", "cluster").sortWithinPartitions("cluster")


def find_seed(df: DataFrame, unique_id: int | None = None) -> Row | None:
    """Return the row with `unique_id`, which must exist. Defaults to the smallest id, or None if `df` is empty."""
    if unique_id is None:
        return df.orderBy("unique_id").first()
    seed = df.filter(F.col("unique_id") == unique_id).first()
    if seed is None:
        raise LookupError(f"there is no usable vector with unique_id {unique_id}")
    return seed


def get_top_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first k rows by the `order_by` expressions, with `rank`. Each task emits only its local top k."""
    top_k_df = df.orderBy(*map(F.expr, order_by)).limit(k)
    collected_df = top_k_df.selectExpr(
        f"sort_array(collect_list(struct({', '.join(order_by)}, struct(*) AS row))).row AS rows"
    )
    return collected_df.selectExpr("posexplode(rows) AS (place, row)").selectExpr(
        "place + 1 AS rank", "row.*"
    )


def find_nearest_to_seed(
    index_df: DataFrame, k: int, unique_id: int | None = None
) -> DataFrame:
    """Return `(query_id, rank, unique_id, distance)` for an indexed vector's k nearest neighbours, including itself."""
    query_id, distance_expr = "NULL", "0D"
    if seed := find_seed(index_df, unique_id):
        embedding = vectors.array_elements("embedding", len(seed.embedding))
        query_id = seed.unique_id
        distance_expr = vectors.squared_l2(embedding, vectors.constants(seed.embedding))
    nearest_df = get_top_k(
        index_df.selectExpr("unique_id", f"{distance_expr} AS distance"),
        ["distance", "unique_id"],
        k,
    )
    return nearest_df.selectExpr(f"bigint({query_id}) AS query_id", "*")
