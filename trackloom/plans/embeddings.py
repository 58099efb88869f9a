"""Jobs that build, cluster and persist track embeddings from the raw catalog."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trackloom.functions import vectors
from trackloom.operators.autoencoder import encode, with_row_error
from trackloom.operators.blocks import RowBlocks
from trackloom.operators.embedding_model import with_pca_embedding
from trackloom.operators.features import ModelInputs
from trackloom.operators.kmeans import fit_kmeans, with_clusters
from trackloom.operators.pca import PrincipalAxes
from trackloom.operators.search import repartition_by_cluster
from trackloom.operators.training import TrainingSchedule
from trackloom.plans.autoencoders import (
    DEFAULT_SCHEDULE,
    PLAIN_SPEC,
    build_ensemble_specs,
    train_and_store,
)
from trackloom.plans.exports import flatten_embeddings
from trackloom.plans.features import prepare_model_inputs
from trackloom.schemas import AUDIO_FEATURES, DEFAULT_SEED
from trackloom.session import (
    checkpoint,
    meanwhile,
    resolve_output_folder,
    create_small_dataframe,
)
from trackloom.sources.csv_files import write_csv
from trackloom.sources.versions import write_table

CLUSTERS = 6

_LATENT_SCHEMA = "unique_id bigint, src_pos bigint, cluster int, embedding array<double>, squared_error double"
_ENSEMBLE_SCHEMA = "unique_id bigint, src_pos bigint, genre string, cluster int, embedding array<double>"


def build_pca_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build and write embeddings of the top principal components and the year, clustered by audio features."""
    folder = f"{resolve_output_folder(spark, output_dir)}/pca"
    # A full PCA projection is a rotation of the features, so clustering either one gives the same clusters.
    audio_vector = vectors.columns(AUDIO_FEATURES)
    inputs = prepare_model_inputs(spark, data_dir, output_dir)
    with complete_tracks(inputs, folder) as tracks, RowBlocks(
        tracks, "unique_id", audio_vector, seed
    ) as blocks:
        axes = PrincipalAxes.fit_blocks(blocks, AUDIO_FEATURES)
        kmeans_model = fit_kmeans(blocks, [clusters], seed)[clusters]
    clustered = with_pca_embedding(kmeans_model.assign(tracks, audio_vector), axes)
    columns = ("unique_id", "src_pos", "cluster", "year_encoded", "embedding")
    embeddings = write_table(
        repartition_by_cluster(clustered.select(*columns)), f"{folder}/embeddings"
    )
    write_csv(
        flatten_embeddings(embeddings), f"{folder}/embeddings_csv", skip_empty=False
    )
    return embeddings


def build_latent_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = CLUSTERS,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Train an autoencoder, encode each complete track as a 2-D embedding, then cluster and write the embeddings."""
    folder = f"{resolve_output_folder(spark, output_dir)}/plain"
    with complete_tracks(
        prepare_model_inputs(spark, data_dir, output_dir), folder
    ) as tracks:
        models = train_and_store(tracks, [PLAIN_SPEC], folder, schedule)
    result = create_small_dataframe(spark, [], _LATENT_SCHEMA)
    if models:
        network = models[0].network
        encoded = with_row_error(
            encode(tracks, [network], "embedding"), network, "squared_error"
        )
        result = _cluster_embeddings(
            encoded,
            result.columns,
            PLAIN_SPEC.encoder_widths[-1],
            clusters,
            schedule.seed,
        )
    return write_table(repartition_by_cluster(result), f"{folder}/embeddings")


def build_ensemble_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = CLUSTERS,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Train the genre and audio autoencoders, then concatenate, cluster and write their track embeddings."""
    folder = f"{resolve_output_folder(spark, output_dir)}/ensemble"
    with complete_tracks(
        prepare_model_inputs(spark, data_dir, output_dir), folder
    ) as tracks:
        specs = build_ensemble_specs(spark, data_dir, folder)
        models = train_and_store(tracks, specs, folder, schedule)
    result = create_small_dataframe(spark, [], _ENSEMBLE_SCHEMA)
    if models:
        encoded = encode(tracks, [model.network for model in models], "embedding")
        width = sum(spec.encoder_widths[-1] for spec in specs)
        result = _cluster_embeddings(
            encoded, result.columns, width, clusters, schedule.seed
        )
    return write_table(repartition_by_cluster(result), f"{folder}/embeddings")


@contextmanager
def complete_tracks(inputs: ModelInputs, folder: str) -> Iterator[DataFrame]:
    """Yield the rows with complete features while writing the incomplete rows to `folder` in the background."""
    spark = inputs.complete.sparkSession
    with meanwhile(
        spark, lambda: write_table(inputs.incomplete, f"{folder}/incomplete_rows")
    ):
        yield inputs.complete


def _cluster_embeddings(
    encoded: DataFrame, columns: list[str], width: int, clusters: int, seed: int
) -> DataFrame:
    embeddings = checkpoint(
        encoded.select(*(name for name in columns if name != "cluster"))
    )
    return with_clusters(
        embeddings,
        "unique_id",
        vectors.array_elements("embedding", width),
        clusters,
        seed,
    ).select(columns)
