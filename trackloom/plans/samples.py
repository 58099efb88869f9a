"""Reproducible track sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators import sampling
from trackloom.operators.catalog import distinct_recordings
from trackloom.schemas import DEFAULT_SEED
from trackloom.session import checkpoint
from trackloom.sources.tables import load

ROWS_PER_CLUSTER = 5_000
UNIFORM_DRAWS = 20_000


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact fraction of the deduplicated catalog, without replacement."""
    catalog = load(spark, data_dir, "track_catalog")
    deduplicated = checkpoint(distinct_recordings(catalog).select("src_pos"))
    sampled = sampling.sample_fraction(deduplicated, "src_pos", fraction, seed)
    return catalog.select("src_pos", "track_id", "genre").join(
        sampled, "src_pos", "left_semi"
    )


def sample_per_cluster(
    spark: SparkSession,
    data_dir: str,
    size: int = ROWS_PER_CLUSTER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `size` tracks from each cluster. Smaller clusters are returned in full."""
    tracks = load(spark, data_dir, "track_vectors").select("unique_id", "cluster")
    sampled = sampling.sample_per_group(tracks, "cluster", "unique_id", size, seed)
    return sampled.withColumnRenamed("group_size", "cluster_size")


def sample_with_replacement(
    spark: SparkSession,
    data_dir: str,
    draws: int = UNIFORM_DRAWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample tracks uniformly with replacement."""
    tracks = load(spark, data_dir, "track_vectors").select("unique_id", "cluster")
    return sampling.sample_with_replacement(tracks, "unique_id", draws, seed)
