"""Streaming job that serves recommendation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators.joins import filter_by_keys
from trackloom.operators.neighbours import NeighbourIndex
from trackloom.operators.recommendation import all_seed_vectors, answer_requests
from trackloom.plans.recommendations import RECOMMENDATION_COLUMNS, recommendation_index
from trackloom.plans.search import indexed_vectors
from trackloom.session import checkpoint, run_concurrently
from trackloom.sources.tables import compute_file_fingerprint, load
from trackloom.sources.versions import append_batch, read_log, reuse_or_write
from trackloom.streaming.landing import (
    AVAILABLE_NOW,
    TriggerSettings,
    read_landing_stream,
    run_stream,
)

_RECOMMENDATION_SCHEMA = """
    request_id bigint, query_id bigint, rank int, unique_id bigint, distance double, popularity double,
    score double"""


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Serve each request exactly once from a persisted index, which is rebuilt only when its inputs change."""
    output_path = f"{output_dir}/streamed_recommendations"
    index, seeds = _load_serving_tables(spark, data_dir, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = checkpoint(batch_df)
        requested_seeds = checkpoint(filter_by_keys(seeds, requests, "track_id"))
        recommendations = answer_requests(requests, requested_seeds, index).select(
            "request_id", *RECOMMENDATION_COLUMNS
        )
        append_batch(checkpoint(recommendations), output_path, batch_id)

    requests = read_landing_stream(
        spark, landing_dir, "recommend_requests", pace
    ).select("request_id", "track_id")
    run_stream(
        requests.dropDuplicates(["request_id"]),
        process_batch,
        output_dir,
        "requests",
        pace,
    )
    return read_log(spark, output_path, _RECOMMENDATION_SCHEMA)


def _load_serving_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[NeighbourIndex, DataFrame]:
    """Load or build the persisted index and the seed vector of every track that has one."""
    catalog = load(spark, data_dir, "track_catalog")
    fingerprint = compute_file_fingerprint(
        catalog, load(spark, data_dir, "track_vectors")
    )

    def load_or_build_seeds() -> DataFrame:
        seeds = all_seed_vectors(catalog, indexed_vectors(spark, data_dir)).orderBy(
            "track_id"
        )
        return reuse_or_write(
            spark, f"{output_dir}/serving/seeds", fingerprint, lambda: seeds
        )

    index, seeds = run_concurrently(
        spark,
        lambda: recommendation_index(spark, data_dir, output_dir),
        load_or_build_seeds,
    )
    return index, seeds
