"""Jobs that build and search persisted vector indexes of any width. Query vectors need not be in the index.

Indexed and query vectors are rounded to 32-bit floats. Search is exact and uses squared distance in double precision.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators.autoencoder import encode
from trackloom.operators.features import filter_complete_rows
from trackloom.operators.joins import lookup_join
from trackloom.operators.neighbours import NeighbourIndex, SearchSettings
from trackloom.operators.recommendation import NEIGHBOURS
from trackloom.operators.search import validate_for_index, infer_embedding_width
from trackloom.plans.autoencoders import load_saved_networks
from trackloom.plans.components import project_catalog_and_fetched_tracks
from trackloom.plans.features import prepare_features
from trackloom.session import (
    checkpoint,
    run_concurrently,
    measured,
    resolve_output_folder,
)
from trackloom.sources.tables import load
from trackloom.sources.versions import require_version

# The saved networks whose latent vectors are concatenated to form each model's embedding.
LATENT_MODELS = {"plain": ("plain",), "ensemble": ("genre", "audio")}


def index_bundle(
    embeddings: DataFrame,
    index_path: str,
    k: int = NEIGHBOURS,
    details: DataFrame | None = None,
) -> int:
    """Write an index of `(unique_id, embedding, ...)` for up to k neighbours, and return its embedding width.

    The index uses the most common width. Vectors with a different width or non-finite values are dropped.
    `details` has one row per `unique_id`, with extra columns to include in search results.
    """
    width = infer_embedding_width(embeddings)
    if details is not None:
        embeddings = embeddings.join(details, "unique_id")
    NeighbourIndex.build(
        validate_for_index(embeddings, width)[0], SearchSettings(k)
    ).write(index_path, width=width)
    return width


def search_index(queries: DataFrame, index_path: str, k: int = NEIGHBOURS) -> DataFrame:
    """Return the k nearest neighbours of each `(query_id, embedding)` that is finite and matches the index width."""
    spark = queries.sparkSession
    valid_queries, _ = validate_for_index(
        queries, require_version(spark, index_path).notes["width"]
    )
    return NeighbourIndex.read(spark, index_path).limited_to(k).nearest(valid_queries)


def index_vectors(
    spark: SparkSession, vectors_path: str, index_path: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Index Parquet files of `(unique_id, embedding)` of any width, and return the number of vectors per cell."""
    index_bundle(spark.read.parquet(vectors_path), index_path, k)
    return (
        NeighbourIndex.read(spark, index_path)
        .points.groupBy(F.col("_cell").alias("cell"))
        .count()
    )


def search_vectors(
    spark: SparkSession, queries_path: str, index_path: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Search a stored index with Parquet files of `(query_id, embedding)`."""
    return search_index(spark.read.parquet(queries_path), index_path, k)


def search_latent_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Index embeddings from the saved plain and ensemble autoencoders, and query both for each requested track."""
    output = resolve_output_folder(spark, output_dir)
    features, networks = run_concurrently(
        spark,
        lambda: prepare_features(spark, data_dir, output_dir),
        lambda: load_saved_networks(spark, data_dir),
    )
    requested_ids = (
        load(spark, data_dir, "recommend_requests").select("track_id").distinct()
    )
    requested_tracks = lookup_join(
        features.select("track_id", "unique_id"), requested_ids, "track_id", "left_semi"
    )
    seeds = measured(
        requested_tracks.groupBy("track_id").agg(F.min("unique_id").alias("query_id"))
    )

    def index_and_search(model: str) -> DataFrame:
        encoded = encode(
            filter_complete_rows(features),
            [networks[name] for name in LATENT_MODELS[model]],
            "embedding",
        )
        embeddings = checkpoint(encoded.select("unique_id", "embedding"))
        path = f"{output}/neighbours/{model}"
        width = index_bundle(embeddings, path, k)
        neighbours = search_index(
            embeddings.toDF("query_id", "embedding").join(
                seeds, "query_id", "left_semi"
            ),
            path,
            k,
        )
        label_exprs = f"'{model}' AS model", f"{width} AS dimension"
        return neighbours.selectExpr(
            *label_exprs, "query_id", "rank", "unique_id", "distance"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(index_and_search, model) for model in LATENT_MODELS)
        ),
    )


def search_fetched_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Find each fetched track's nearest catalog tracks by audio features, even if it is not in the catalog."""
    path = f"{resolve_output_folder(spark, output_dir)}/neighbours/components"
    catalog_tracks, fetched_tracks = project_catalog_and_fetched_tracks(
        spark, data_dir, output_dir
    )
    enriched = catalog_tracks.select("src_pos", "components").join(
        load(spark, data_dir, "track_catalog"), "src_pos"
    )
    index_bundle(
        checkpoint(
            enriched.selectExpr(
                "src_pos AS unique_id", "components AS embedding", "track_id"
            )
        ),
        path,
        k,
    )
    neighbours = search_index(
        checkpoint(
            fetched_tracks.selectExpr("track_id AS query_id", "components AS embedding")
        ),
        path,
        k,
    )
    return neighbours.selectExpr(
        "query_id AS query_track_id",
        "rank",
        "unique_id AS src_pos",
        "track_id",
        "distance",
    )
