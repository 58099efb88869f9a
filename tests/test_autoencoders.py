"""Tests for autoencoder convergence, loss reporting and checkpoint recovery."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.awkward import network_rows
from tests.plain_numpy import (
    assert_clusters_converged,
    column,
    load_complete_tracks,
    apply_layers,
)
from tests.support import create_data_dir, make_catalog_row, collect_sorted_rows
from trackloom.kernels.network import flatten
from trackloom.operators import blocks
from trackloom.operators.autoencoder import InputSpec, reconstruction_errors
from trackloom.operators.training import NetworkSpec, TrainingSchedule, train
from trackloom.plans import autoencoders, embeddings
from trackloom.sources.folders import Folder
from trackloom.sources.versions import read_table


def load_layers(spark, model_dir: str, network: str) -> list:
    return (
        read_table(spark, f"{model_dir}/network_layers")
        .filter(f"network = '{network}'")
        .orderBy("layer")
        .collect()
    )


def one_hot_encode_genres(spark, model_dir: str, rows: list[dict]) -> np.ndarray:
    genres = [
        row.genre
        for row in read_table(spark, f"{model_dir}/genres").orderBy("code").collect()
    ]
    return np.array(
        [[row["genre"] == genre for genre in genres] for row in rows], float
    )


def assert_learned(
    layers,
    inputs: np.ndarray,
    widths: list[int],
    max_loss_ratio: float,
    feature_weights=1.0,
) -> None:
    hidden_activations = ["relu"] * (len(layers) // 2 - 1)
    assert [len(layer.bias) for layer in layers] == [*widths, inputs.shape[1]]
    assert [layer.activation for layer in layers] == [
        *hidden_activations,
        "linear",
        *hidden_activations,
        "sigmoid",
    ]
    loss = np.mean(feature_weights * np.square(apply_layers(layers, inputs) - inputs))
    assert_allclose(column(layers, "loss"), loss)
    assert loss <= max_loss_ratio * np.mean(feature_weights * inputs.var(axis=0))


@pytest.fixture
def stop_at_pass(monkeypatch):
    """Provide a function that makes a pass's checkpoint write fail once and returns a live list of saved passes."""

    def inject_failure(pass_number: int) -> list[int]:
        saved_passes = []
        original_write_json = Folder.write_json
        pending_failures = [pass_number]

        def write_or_fail(folder, name, document):
            if name.startswith("pass-"):
                if pending_failures == [len(document["losses"])]:
                    raise InterruptedError(pending_failures.pop())
                saved_passes.append(len(document["losses"]))
            original_write_json(folder, name, document)

        monkeypatch.setattr(Folder, "write_json", write_or_fail)
        return saved_passes

    return inject_failure


@pytest.fixture(scope="module")
def curve(spark):
    """Return points on a 3D curve that a single latent dimension can represent."""
    return spark.range(30_000).selectExpr(
        "id", "id / 3e4 AS x", "pow(id / 3e4, 2) AS y", "1 - id / 6e4 AS z"
    )


@pytest.fixture(params=[blocks.BLOCK_ROWS, 900], ids=["one block", "many blocks"])
def any_blocks(request, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", request.param)


CURVE_DESIGN = NetworkSpec("curve", InputSpec(("x", "y", "z")), (4, 1))


def test_plain_training(spark, data_dir, tmp_path, any_blocks):
    layers = (
        autoencoders.autoencoder_train(spark, data_dir, str(tmp_path))
        .orderBy("layer")
        .collect()
    )
    assert_learned(layers, load_complete_tracks(data_dir).sound, [8, 4, 2, 4, 8], 0.8)
    model_dir = f"{tmp_path}/plain"
    assert [row.weights for row in load_layers(spark, model_dir, "plain")] == [
        row.weights for row in layers
    ]
    epochs, losses = zip(
        *collect_sorted_rows(
            read_table(spark, f"{model_dir}/epoch_losses"), "epoch", "mean_loss"
        ),
        strict=True,
    )
    assert epochs == tuple(range(1, 11))
    assert losses[-1] < losses[0]


def test_weighted_training(spark, data_dir, any_blocks):
    rows, audio_features = load_complete_tracks(data_dir)
    inputs = np.column_stack(
        [column(rows, "popularity"), column(rows, "year_encoded"), audio_features]
    )
    layers = (
        autoencoders.weighted_autoencoder_train(spark, data_dir)
        .orderBy("layer")
        .collect()
    )
    assert_learned(layers, inputs, [8, 4, 2, 4, 8], 0.8, np.array([2, 2] + [1] * 13))


def test_ensemble_training(spark, any_dir, tmp_path, any_blocks):
    rows, audio_features = load_complete_tracks(any_dir)
    layers = (
        autoencoders.ensemble_train(spark, any_dir, str(tmp_path))
        .orderBy("network", "layer")
        .collect()
    )
    assert_learned(layers[:4], audio_features, [6, 2, 6], 0.8)
    assert_learned(
        layers[4:],
        one_hot_encode_genres(spark, f"{tmp_path}/ensemble", rows),
        [32, 1, 32],
        0.95,
    )


def test_network_handles_high_cardinality_genres(spark, tmp_path):
    # Rows with a null tempo add their genre to the vocabulary but are excluded from training.
    catalog = [
        make_catalog_row(
            n, sound=n % 500, genre=f"g{n:05d}", tempo=n if n % 100 == 0 else None
        )
        for n in range(20_000)
    ]
    data_dir = create_data_dir(tmp_path, track_catalog=catalog)
    schedule = TrainingSchedule(epochs=1, batch_size=200, min_steps=1)
    rows = (
        embeddings.build_ensemble_embeddings(
            spark, data_dir, data_dir, schedule=schedule
        )
        .orderBy("src_pos")
        .collect()
    )
    layers = load_layers(spark, f"{data_dir}/ensemble", "genre")
    assert [len(layer.bias) for layer in layers] == [32, 1, 32, 20_000]
    one_hot = column(rows, "src_pos")[:, None] == np.arange(20_000)
    assert_allclose(
        column(rows, "embedding")[:, :1], apply_layers(layers[:2], one_hot), atol=1e-9
    )


def test_genre_rows_are_expanded_in_bounded_chunks():
    chunks = InputSpec(tuple(map(str, range(20_000))), "genre").expand(
        np.arange(1000.0).repeat(2)[:, None]
    )
    chunk_bytes, one_hot_counts = zip(
        *((rows.nbytes, (rows * counts).sum()) for rows, counts in chunks), strict=True
    )
    assert max(chunk_bytes) < 20e6 and sum(one_hot_counts) == 2 * 999


def test_block_averaged_model_generalises_to_held_out_rows(
    curve, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 700)
    monkeypatch.setattr(blocks, "_FAN_IN", 4)
    (trained,) = train(
        curve.filter("id % 3 != 0"),
        "id",
        [CURVE_DESIGN],
        str(tmp_path),
        TrainingSchedule(epochs=4),
    )
    assert (
        reconstruction_errors(curve.filter("id % 3 = 0"), [trained.network], {})
        .first()
        .mse
        < 0.003
    )


def test_training_resumes_from_the_last_epoch(curve, tmp_path, stop_at_pass):
    def run_training(df, run_name: str):
        (trained,) = train(
            df,
            "id",
            [CURVE_DESIGN],
            f"{tmp_path}/{run_name}",
            TrainingSchedule(epochs=3),
        )
        return flatten(trained.network.layers).tolist(), trained.history

    expected = run_training(curve, "straight")
    saved_passes = stop_at_pass(3)
    with pytest.raises(InterruptedError):
        run_training(curve, "stopped")
    assert run_training(curve.repartition(5), "stopped") == expected
    assert saved_passes == [1, 2, 3]
    assert run_training(curve.filter("id > 0"), "stopped") != expected


def test_evicted_blocks_are_recomputed_deterministically(spark, curve):
    with blocks.RowBlocks(curve.repartition(3), "id", ["x", "y"], seed=1) as row_blocks:
        expected_checksum = row_blocks.checksum()
        spark.catalog.clearCache()
        assert row_blocks.checksum() == expected_checksum


def test_full_batch_training_matches_adam_and_resumes_after_interruption(
    spark, awkward_dir, tmp_path, stop_at_pass
):
    audio_features = load_complete_tracks(awkward_dir).sound
    layers = [row for row in reversed(network_rows()) if row["network"] == "plain"]
    layers = [
        row | {name: np.array(row[name], complex) for name in ("weights", "bias")}
        for row in layers
    ]
    param_arrays = [row[name] for row in layers for name in ("weights", "bias")]
    params = [
        (values, idx) for values in param_arrays for idx in np.ndindex(values.shape)
    ]

    def compute_loss() -> complex:
        return np.mean((apply_layers(layers, audio_features) - audio_features) ** 2)

    def compute_partial_derivative(values: np.ndarray, idx: tuple) -> float:
        values[idx] += 1e-30j
        derivative = compute_loss().imag / 1e-30
        values[idx] = values[idx].real
        return derivative + 1e-8 * values[idx].real

    expected = [compute_loss().real]
    first_moment = 0
    second_moment = 0
    for step in range(1, 11):
        gradient = np.array([compute_partial_derivative(*param) for param in params])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        updates = (
            0.1
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        for (values, idx), update in zip(params, updates, strict=True):
            values[idx] -= update
        expected.append(compute_loss().real)

    saved_passes = stop_at_pass(5)
    with pytest.raises(InterruptedError):
        autoencoders.autoencoder_continue_training(spark, awkward_dir, str(tmp_path))
    steps = (
        autoencoders.autoencoder_continue_training(spark, awkward_dir, str(tmp_path))
        .orderBy("step")
        .collect()
    )
    assert saved_passes == list(range(1, 11))
    assert_allclose(column(steps, "loss"), expected, rtol=1e-9)
    saved_layers = load_layers(spark, f"{tmp_path}/continued", "plain")
    assert_allclose(saved_layers[0].weights, layers[0]["weights"].real, atol=1e-8)


def test_latent_embeddings_align_with_source_rows(spark, any_dir, tmp_path):
    tracks, audio_features = load_complete_tracks(any_dir)
    rows = (
        embeddings.build_latent_embeddings(spark, any_dir, str(tmp_path))
        .orderBy("unique_id")
        .collect()
    )
    layers = load_layers(spark, f"{tmp_path}/plain", "plain")
    labels = column(rows, "cluster")
    assert [row.src_pos for row in rows] == [row["src_pos"] for row in tracks]
    assert_allclose(
        column(rows, "embedding"), apply_layers(layers[:3], audio_features), atol=1e-9
    )
    assert_allclose(
        column(rows, "squared_error"),
        np.square(apply_layers(layers, audio_features) - audio_features).mean(axis=1),
    )
    assert (
        column(rows, "squared_error").mean() <= 0.8 * audio_features.var(axis=0).mean()
    )
    assert_clusters_converged(column(rows, "embedding"), labels, 6)
    within_cluster_variance = sum(
        audio_features[labels == n].var(axis=0).sum() * np.mean(labels == n)
        for n in range(6)
    )
    assert within_cluster_variance <= 0.85 * audio_features.var(axis=0).sum()


def test_ensemble_concatenates_genre_and_audio_embeddings(spark, any_dir, tmp_path):
    tracks, audio_features = load_complete_tracks(any_dir)
    rows = (
        embeddings.build_ensemble_embeddings(spark, any_dir, str(tmp_path))
        .orderBy("unique_id")
        .collect()
    )
    model_dir = f"{tmp_path}/ensemble"
    vectors = column(rows, "embedding")
    genre_vectors = apply_layers(
        load_layers(spark, model_dir, "genre")[:2],
        one_hot_encode_genres(spark, model_dir, tracks),
    )
    audio_vectors = apply_layers(
        load_layers(spark, model_dir, "audio")[:2], audio_features
    )
    assert_allclose(vectors, np.hstack([genre_vectors, audio_vectors]), atol=1e-9)
    assert len({(row.genre, row.embedding[0]) for row in rows}) == len(
        {row.genre for row in rows}
    )
    assert len(np.unique(np.hstack([audio_features, vectors[:, 1:]]), axis=0)) == len(
        np.unique(audio_features, axis=0)
    )
    assert vectors.std(axis=0).min() > 0
    assert_clusters_converged(vectors, column(rows, "cluster"), 6)


def test_ensemble_embeddings_handle_all_null_genres(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path, track_catalog=[make_catalog_row(n, genre=None) for n in range(4)]
    )
    rows = embeddings.build_ensemble_embeddings(
        spark, data_dir, schedule=TrainingSchedule(epochs=1)
    ).collect()
    assert np.isfinite(column(rows, "embedding")).all()
    assert sorted(row.cluster for row in rows) == [0, 1, 2, 3]
