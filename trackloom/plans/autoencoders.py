"""Jobs that train and apply autoencoders to embed tracks in two or three dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators.autoencoder import (
    Autoencoder,
    InputSpec,
    encode,
    networks_from_frame,
    networks_to_frame,
    reconstruction_errors,
)
from trackloom.operators.encoding import Vocabulary
from trackloom.operators.training import (
    NetworkSpec,
    TrainingSchedule,
    TrainingResult,
    train_full_batch,
    train,
)
from trackloom.plans.features import prepare_model_inputs
from trackloom.schemas import ATTRIBUTES, AUDIO_FEATURES, SCALED_COLUMNS
from trackloom.session import (
    run_concurrently,
    resolve_output_folder,
    create_small_dataframe,
)
from trackloom.sources.tables import load
from trackloom.sources.versions import write_table

# Popularity and year have double weight in the weighted loss.
ATTRIBUTE_WEIGHTS = dict.fromkeys(ATTRIBUTES, 2.0)

# Network specs and encoder layer widths. The genre network has one input per genre.
PLAIN_SPEC = NetworkSpec("plain", InputSpec(AUDIO_FEATURES), (8, 4, 2))
WEIGHTED_SPEC = NetworkSpec(
    "weighted",
    InputSpec(SCALED_COLUMNS),
    (8, 4, 2),
    tuple(ATTRIBUTE_WEIGHTS.get(name, 1.0) for name in SCALED_COLUMNS),
)
AUDIO_SPEC = NetworkSpec("audio", InputSpec(AUDIO_FEATURES), (6, 2))
GENRE_WIDTHS = (32, 1)

DEFAULT_SCHEDULE = TrainingSchedule()


def autoencoder_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Train and save the autoencoder that reduces the audio features to two dimensions."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/plain"
    results = train_and_store(
        _load_training_rows(spark, data_dir, output_dir),
        [PLAIN_SPEC],
        model_dir,
        schedule,
    )
    return _build_layer_report(spark, results).drop("network")


def weighted_autoencoder_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Train and save an autoencoder on attributes and audio features, with double loss weight on the attributes."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/weighted"
    results = train_and_store(
        _load_training_rows(spark, data_dir, output_dir),
        [WEIGHTED_SPEC],
        model_dir,
        schedule,
    )
    return _build_layer_report(spark, results).drop("network")


def ensemble_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Train and save two independent autoencoders, one on genres and one on audio features."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/ensemble"
    training_df, specs = run_concurrently(
        spark,
        lambda: _load_training_rows(spark, data_dir, output_dir),
        lambda: build_ensemble_specs(spark, data_dir, model_dir),
    )
    return _build_layer_report(
        spark, train_and_store(training_df, specs, model_dir, schedule)
    )


def autoencoder_continue_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 10,
    rate: float = 0.1,
) -> DataFrame:
    """Fine-tune the saved plain autoencoder with full-batch steps, save it and return the loss curve."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/continued"
    network = load_saved_networks(spark, data_dir)["plain"]
    training_df = _load_training_rows(spark, data_dir, output_dir)
    result = train_full_batch(
        training_df, "src_pos", network, f"{model_dir}/progress", steps, rate
    )
    losses = []
    if result:
        write_table(
            networks_to_frame(spark, [result.network]), f"{model_dir}/network_layers"
        )
        losses = [*result.history, result.loss]
    return create_small_dataframe(
        spark, list(enumerate(losses)), "step int, loss double"
    )


def autoencoder_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each complete track as a 2D embedding with the saved plain autoencoder."""
    return _encode(spark, data_dir, output_dir, ["plain"])


def ensemble_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each complete track as a 3D embedding with the saved genre and audio autoencoders."""
    return _encode(spark, data_dir, output_dir, ["genre", "audio"])


def reconstruction_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each saved autoencoder's unweighted and weighted reconstruction error over the catalog."""
    networks = list(load_saved_networks(spark, data_dir).values())
    return reconstruction_errors(
        _load_training_rows(spark, data_dir, output_dir), networks, ATTRIBUTE_WEIGHTS
    )


def load_saved_networks(spark: SparkSession, data_dir: str) -> dict[str, Autoencoder]:
    """Load the autoencoders from the `network_layers` table in `data_dir`, keyed by name."""
    return networks_from_frame(
        load(spark, data_dir, "network_layers"), categories={"genre": "genre"}
    )


def build_ensemble_specs(
    spark: SparkSession, data_dir: str, model_dir: str
) -> list[NetworkSpec]:
    """Save the catalog's genre vocabulary under `model_dir` and return the genre and audio network specs."""
    genre_vocab = Vocabulary.fit(load(spark, data_dir, "track_catalog"), "genre")
    write_table(genre_vocab.to_frame(spark), f"{model_dir}/genres")
    return [
        NetworkSpec(
            "genre", InputSpec(tuple(genre_vocab.listed()), "genre"), GENRE_WIDTHS
        ),
        AUDIO_SPEC,
    ]


def train_and_store(
    training_df: DataFrame,
    specs: Sequence[NetworkSpec],
    model_dir: str,
    schedule: TrainingSchedule,
) -> list[TrainingResult]:
    """Train on complete rows and save the weights and per-epoch mean loss under `model_dir`."""
    spark = training_df.sparkSession
    results = train(training_df, "src_pos", specs, f"{model_dir}/progress", schedule)
    layers_df = networks_to_frame(spark, [result.network for result in results])
    loss_rows = [
        (result.network.name, *entry)
        for result in results
        for entry in enumerate(result.history, start=1)
    ]
    losses_df = create_small_dataframe(
        spark, loss_rows, "network string, epoch int, mean_loss double"
    )
    run_concurrently(
        spark,
        lambda: write_table(layers_df, f"{model_dir}/network_layers"),
        lambda: write_table(losses_df, f"{model_dir}/epoch_losses"),
    )
    return results


def _load_training_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return prepare_model_inputs(spark, data_dir, output_dir, numbered=False).complete


def _build_layer_report(
    spark: SparkSession, results: Sequence[TrainingResult]
) -> DataFrame:
    rows = [
        (
            network.name,
            layer_number,
            layer.activation,
            layer.weights.tolist(),
            layer.bias.tolist(),
            loss,
        )
        for network, loss, _ in results
        for layer_number, layer in enumerate(network.layers, start=1)
    ]
    schema = """
        network string, layer int, activation string, weights array<array<double>>, bias array<double>, loss double"""
    return create_small_dataframe(spark, rows, schema)


def _encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    network_names: Sequence[str],
) -> DataFrame:
    networks, inputs = run_concurrently(
        spark,
        lambda: load_saved_networks(spark, data_dir),
        lambda: prepare_model_inputs(spark, data_dir, output_dir),
    )
    encoded_df = encode(
        inputs.complete, [networks[name] for name in network_names], "embedding"
    )
    return encoded_df.select("unique_id", "src_pos", "embedding")
