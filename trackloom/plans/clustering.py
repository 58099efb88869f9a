"""Jobs that tune, refine, evaluate and profile track clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.functions import vectors
from trackloom.functions.scalars import finite_or_null
from trackloom.operators.blocks import RowBlocks
from trackloom.operators.clusters import compute_cluster_stats, refine_clusters
from trackloom.operators.keyed import first_per_key
from trackloom.operators.kmeans import fit_kmeans, with_clusters
from trackloom.operators.sampling import sample_per_group, sample_with_replacement
from trackloom.operators.search import filter_valid_vectors
from trackloom.operators.silhouette import (
    compute_euclidean_silhouette,
    compute_squared_silhouette,
)
from trackloom.plans.autoencoders import PLAIN_SPEC
from trackloom.plans.embeddings import CLUSTERS, build_latent_embeddings
from trackloom.plans.features import prepare_model_inputs
from trackloom.plans.samples import ROWS_PER_CLUSTER, UNIFORM_DRAWS
from trackloom.schemas import AUDIO_FEATURES, DEFAULT_SEED, EMBEDDING_WIDTH
from trackloom.session import checkpoint, create_small_dataframe
from trackloom.sources.tables import load


def kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    min_k: int = 2,
    max_k: int = 10,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit k-means on the scaled audio features for a range of k, and report centroids and inertia to help select k."""
    features_df = prepare_model_inputs(
        spark, data_dir, output_dir, numbered=False
    ).complete
    with RowBlocks(
        features_df, "src_pos", vectors.columns(AUDIO_FEATURES), seed
    ) as blocks:
        models_by_k = fit_kmeans(blocks, range(min_k, max_k + 1), seed)
    report_rows = [
        (k, cluster, *stats)
        for k, model in models_by_k.items()
        if len(model.centres) == k
        for cluster, stats in enumerate(
            zip(model.centres, model.sizes, model.inertias, strict=True)
        )
    ]
    return create_small_dataframe(
        spark,
        report_rows,
        "k int, cluster int, centre array<double>, size bigint, inertia double",
    )


def kmeans_refine(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Refine the stored clustering with additional k-means iterations."""
    return refine_clusters(
        filter_valid_vectors(load(spark, data_dir, "track_vectors")),
        EMBEDDING_WIDTH,
        iterations,
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored cluster's size, centroid and inertia, along with the total inertia."""
    stats_df = checkpoint(
        compute_cluster_stats(_load_clustered_vectors(spark, data_dir), EMBEDDING_WIDTH)
    )
    return stats_df.withColumn(
        "total_inertia", stats_df.selectExpr("sum(inertia)").scalar()
    )


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's squared Euclidean silhouette score for its stored cluster, without sampling."""
    return compute_squared_silhouette(
        _load_clustered_vectors(spark, data_dir), EMBEDDING_WIDTH
    )


def silhouette_per_cluster_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = ROWS_PER_CLUSTER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each stored cluster's Euclidean silhouette score from an equal-sized sample of every cluster."""
    sample_df = sample_per_group(
        _load_clustered_vectors(spark, data_dir), "cluster", "unique_id", size, seed
    )
    scores_df = checkpoint(compute_euclidean_silhouette(sample_df))
    return scores_df.withColumn(
        "overall", _aggregate_silhouette(scores_df).select("silhouette").scalar()
    )


def silhouette_uniform_draws(
    spark: SparkSession,
    data_dir: str,
    draws: int = UNIFORM_DRAWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the overall Euclidean silhouette score from a uniform sample with replacement."""
    vectors_df = _load_clustered_vectors(spark, data_dir)
    scores_df = compute_euclidean_silhouette(
        sample_with_replacement(vectors_df, "unique_id", draws, seed)
    )
    row_count = vectors_df.selectExpr("count(*)").scalar().alias("row_count")
    return (
        _aggregate_silhouette(scores_df)
        .filter("draws > 0")
        .select(row_count, "draws", "silhouette")
    )


def pca_cluster_quality(
    spark: SparkSession,
    data_dir: str,
    clusters: int = CLUSTERS,
    size: int = ROWS_PER_CLUSTER,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute inertia and a sampled Euclidean silhouette for the clusters `build_pca_embeddings` would produce."""
    features_df = prepare_model_inputs(spark, data_dir, output_dir).complete
    audio_exprs = vectors.columns(AUDIO_FEATURES)
    clustered_df = with_clusters(features_df, "unique_id", audio_exprs, clusters, seed)
    vectors_df = checkpoint(
        clustered_df.selectExpr(
            "unique_id", "cluster", f"{vectors.as_array(audio_exprs)} AS embedding"
        )
    )
    return _compute_cluster_quality(
        vectors_df,
        len(audio_exprs),
        sample_per_group(vectors_df, "cluster", "unique_id", size, seed),
    )


def latent_cluster_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draws: int = UNIFORM_DRAWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run `build_latent_embeddings` and evaluate its clusters by inertia and the silhouette of a uniform sample."""
    embeddings_df = build_latent_embeddings(spark, data_dir, output_dir)
    return _compute_cluster_quality(
        embeddings_df,
        PLAIN_SPEC.encoder_widths[-1],
        sample_with_replacement(embeddings_df, "unique_id", draws, seed),
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored cluster's track and artist counts, mean attributes and most frequent genre."""
    metric_columns = ("popularity", "year", "energy", "danceability")
    assignments_df = (
        load(spark, data_dir, "track_vectors")
        .selectExpr("unique_id AS src_pos", "cluster")
        .dropna()
    )
    joined_df = load(spark, data_dir, "track_catalog").join(assignments_df, "src_pos")
    tracks_df = checkpoint(
        joined_df.select("cluster", "artist_name", "genre", *metric_columns)
    )
    summary_df = tracks_df.groupBy("cluster").agg(
        F.expr("count(*) AS tracks"),
        F.expr("count(DISTINCT artist_name) AS artists"),
        *(
            F.expr(f"avg({finite_or_null(name)}) AS mean_{name}")
            for name in metric_columns
        ),
    )
    genre_counts_df = (
        tracks_df.filter("genre IS NOT NULL").groupBy("cluster", "genre").count()
    )
    top_genres_df = first_per_key(
        genre_counts_df, ["cluster"], ["-count", "genre"]
    ).toDF("cluster", "top_genre", "top_genre_tracks")
    return summary_df.join(top_genres_df, "cluster", "left").fillna(
        {"top_genre_tracks": 0}
    )


def _load_clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors_df = load(spark, data_dir, "track_vectors").drop("year_encoded")
    return filter_valid_vectors(vectors_df.filter("cluster IS NOT NULL"))


def _compute_cluster_quality(
    vectors_df: DataFrame, embedding_dim: int, sample_df: DataFrame
) -> DataFrame:
    return (
        compute_cluster_stats(vectors_df, embedding_dim)
        .drop("centre")
        .join(compute_euclidean_silhouette(sample_df), "cluster", "left")
    )


def _aggregate_silhouette(scores_df: DataFrame) -> DataFrame:
    weighted_mean_expr = (
        "sum(sample_rows * silhouette) / sum(sample_rows) AS silhouette"
    )
    return scores_df.selectExpr("sum(sample_rows) AS draws", weighted_mean_expr)
