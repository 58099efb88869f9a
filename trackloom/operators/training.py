"""Distributed autoencoder training with resumable checkpoints.

Running a Spark job per mini-batch would be dominated by overhead, so `train` runs one job per epoch: each
row block runs its own mini-batch Adam steps from the shared state, and the resulting states are averaged
(local SGD; Zinkevich et al., 2010). `train_full_batch` instead uses the exact gradient over the whole table.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from trackloom.kernels.network import (
    AdamState,
    Layer,
    adam_step,
    flatten,
    loss_gradient,
    init_adam,
    with_parameters,
)
from trackloom.operators.autoencoder import (
    Autoencoder,
    InputSpec,
    prepare_inputs,
    squared_errors,
)
from trackloom.operators.blocks import Block, RowBlocks
from trackloom.schemas import DEFAULT_SEED
from trackloom.sources.folders import Folder

_INITIAL_RELU_ACTIVATION = 0.25
_SIGMOID_SLOPE = 0.25


class NetworkSpec(NamedTuple):
    """An autoencoder's inputs, encoder layer widths and per-input loss weights. The decoder mirrors the encoder."""

    name: str
    inputs: InputSpec
    encoder_widths: tuple[int, ...]
    input_weights: tuple[float, ...] | float = 1.0

    def loss_weights(self) -> np.ndarray:
        """Return each input's squared-error coefficient: its weight divided by the number of inputs."""
        return np.full(len(self.inputs.names), self.input_weights) / len(
            self.inputs.names
        )


class TrainingSchedule(NamedTuple):
    """Training hyperparameters. The learning rate follows a cosine decay from `rate` to zero.

    Each row block runs one step per `batch_size` rows, and block size is independent of table size. Smaller
    batches are used if the table has too few rows to fill `min_steps` batches.
    """

    epochs: int = 10
    rate: float = 0.02
    batch_size: int = 96
    min_steps: int = 96
    seed: int = DEFAULT_SEED


class TrainingResult(NamedTuple):
    """A trained network, its final loss over all rows, and its loss history."""

    network: Autoencoder
    loss: float
    history: list[float]


def train(
    df: DataFrame,
    id_column: str,
    specs: Sequence[NetworkSpec],
    checkpoint_dir: str,
    schedule: TrainingSchedule,
) -> list[TrainingResult]:
    """Train independent networks in shared passes over the data. `history` holds each epoch's mean batch loss.

    Inputs must lie in [0, 1], the range of the sigmoid outputs. Each epoch is checkpointed under `checkpoint_dir`,
    and a rerun with the same rows and settings resumes from the latest checkpoint. Empty input returns an empty list.
    """
    df, input_exprs, column_indices = prepare_inputs(
        df, [spec.inputs for spec in specs]
    )
    with RowBlocks(df, id_column, input_exprs, schedule.seed) as blocks:
        if not blocks.rows:
            return []
        average = partial(_average_per_network, blocks, column_indices)
        moments = average([partial(_compute_moments, spec.inputs) for spec in specs])
        initial_layers = [
            _init_layers(*pair, schedule.seed)
            for pair in zip(specs, moments, strict=True)
        ]

        def run_epoch(
            epoch: int, states: list[AdamState]
        ) -> tuple[list[AdamState], list[float]]:
            network_args = zip(specs, initial_layers, states, strict=True)
            results = average(
                [
                    partial(_run_local_epoch, *args, schedule, epoch)
                    for args in network_args
                ]
            )
            return [
                AdamState(*np.split(result[2:], 3), result[1]) for result in results
            ], [result[0] for result in results]

        fingerprint = blocks.rows, zlib.crc32(np.concatenate(moments))
        checkpoint_folder = _get_checkpoint_folder(
            df.sparkSession, checkpoint_dir, fingerprint, (specs, schedule)
        )
        states, history = _iterate_with_checkpoints(
            checkpoint_folder,
            [init_adam(layers) for layers in initial_layers],
            schedule.epochs,
            run_epoch,
        )
        trained_networks = [
            Autoencoder(
                spec.name, spec.inputs, with_parameters(layers, state.parameters)
            )
            for spec, layers, state in zip(specs, initial_layers, states, strict=True)
        ]
        errors = average(
            [partial(squared_errors, network) for network in trained_networks]
        )
    return [
        TrainingResult(
            trained_networks[i],
            float(errors[i] @ spec.loss_weights()),
            [losses[i] for losses in history],
        )
        for i, spec in enumerate(specs)
    ]


def train_full_batch(
    df: DataFrame,
    id_column: str,
    network: Autoencoder,
    checkpoint_dir: str,
    steps: int = 10,
    rate: float = 0.1,
) -> TrainingResult | None:
    """Minimise mean squared error with full-batch Adam steps. `history` holds the loss before each step.

    Each step is checkpointed under `checkpoint_dir`, like the epochs in `train`. Empty input returns None.
    """
    inputs = network.inputs
    initial_layers = network.layers
    df, input_exprs, _ = prepare_inputs(df, [inputs])
    with RowBlocks(df, id_column, input_exprs, DEFAULT_SEED) as blocks:
        if not blocks.rows:
            return None
        num_values = blocks.rows * len(inputs.names)

        def run_step(
            _: int, states: list[AdamState]
        ) -> tuple[list[AdamState], list[float]]:
            layers = with_parameters(initial_layers, states[0].parameters)
            loss_and_grad = blocks.total(
                lambda block: _compute_loss_and_gradient(
                    layers, inputs, block.points, 1.0
                )
            )
            return [adam_step(states[0], loss_and_grad[1:] / num_values, rate)], [
                loss_and_grad[0] / num_values
            ]

        fingerprint = blocks.rows, blocks.checksum()
        checkpoint_folder = _get_checkpoint_folder(
            df.sparkSession,
            checkpoint_dir,
            fingerprint,
            (flatten(initial_layers).tolist(), rate),
        )
        (state,), history = _iterate_with_checkpoints(
            checkpoint_folder, [init_adam(initial_layers)], steps, run_step
        )
        trained_network = network._replace(
            layers=with_parameters(initial_layers, state.parameters)
        )
        loss = (
            blocks.total(
                lambda block: squared_errors(trained_network, block.points)
            ).sum()
            / num_values
        )
    return TrainingResult(
        trained_network, float(loss), [losses[0] for losses in history]
    )


def _average_per_network(
    blocks: RowBlocks,
    places: Sequence[list[int]],
    measures: Sequence[Callable[[np.ndarray], np.ndarray]],
) -> list[np.ndarray]:
    """Sum each network's statistics over all blocks in one pass, then divide by the row count.

    For each network, `places` holds its column indices and `measures` holds the function applied to those columns.
    """

    def aggregate_block(block: Block) -> np.ndarray:
        partial_sums = [
            measure(block.points[:, indices])
            for measure, indices in zip(measures, places, strict=True)
        ]
        return np.concatenate(
            [
                np.cumsum([len(partial_sum) for partial_sum in partial_sums]),
                *partial_sums,
            ]
        )

    summed_offsets, sums = np.split(blocks.total(aggregate_block), [len(measures)])
    return np.split(sums / blocks.rows, summed_offsets[:-1].astype(int) // blocks.count)


def _get_checkpoint_folder(
    spark: SparkSession,
    checkpoint_dir: str,
    fingerprint: tuple[int, int],
    settings: Any,
) -> Folder:
    """Return a folder keyed by row count, checksum and settings, so unrelated runs do not resume from it."""
    run_hash = hashlib.sha256(repr((fingerprint, settings)).encode()).hexdigest()[:16]
    return Folder(spark, f"{checkpoint_dir}/run-{run_hash}")


def _iterate_with_checkpoints(
    checkpoint_folder: Folder,
    states: list[AdamState],
    num_passes: int,
    run_pass: Callable[[int, list[AdamState]], tuple[list[AdamState], list[float]]],
) -> tuple[list[AdamState], list[list[float]]]:
    """Call `run_pass` until `num_passes` passes are checkpointed, and return the final states and loss history."""
    history: list[list[float]] = []
    checkpoint_files = checkpoint_folder.names("pass-*.json")[:num_passes]
    if checkpoint_files:
        checkpoint = checkpoint_folder.read_json(checkpoint_files[-1])
        states, history = [
            AdamState(*map(np.array, fields)) for fields in checkpoint["states"]
        ], checkpoint["losses"]
    for pass_index in range(len(history), num_passes):
        states, losses = run_pass(pass_index, states)
        history.append([float(loss) for loss in losses])
        serialized_states = [
            [np.asarray(field).tolist() for field in state] for state in states
        ]
        checkpoint_folder.write_json(
            f"pass-{pass_index + 1:06d}.json",
            {"states": serialized_states, "losses": history},
        )
    return states, history


def _compute_moments(inputs: InputSpec, values: np.ndarray) -> np.ndarray:
    """Return a block's per-input sums, followed by the sums of pairwise products if the inputs are numeric."""
    if inputs.category:
        return np.bincount(values[:, 0].astype(int), minlength=len(inputs.names) + 1)[
            1:
        ]
    return np.append(values.sum(axis=0), values.T @ values)


def _compute_loss_and_gradient(
    layers: list[Layer],
    inputs: InputSpec,
    values: np.ndarray,
    input_weights: np.ndarray | float,
) -> np.ndarray:
    """Expand `values` into network inputs and return the total weighted squared error, followed by its gradient."""
    chunks = inputs.expand(values)
    return sum(
        np.append(*loss_gradient(layers, rows, counts * input_weights))
        for rows, counts in chunks
    )


def _init_layers(design: NetworkSpec, moments: np.ndarray, seed: int) -> list[Layer]:
    """Initialise random weights, with biases chosen so the mean input activates every ReLU and is reconstructed.

    Networks this narrow rarely recover from an initially dead ReLU, or from a latent space initialised along
    low-variance directions. For numeric inputs, the outer layers are therefore initialised from the principal axes.
    """
    rng = np.random.default_rng(seed)
    means, second_moments = np.split(moments, [len(design.inputs.names)])
    *hidden_widths, latent_dim = design.encoder_widths
    widths = [len(means), *hidden_widths, latent_dim]
    encoder = [
        _random_orthonormal_matrix(rng, fan_out, fan_in)
        for fan_in, fan_out in pairwise(widths)
    ]
    decoder = [weights.T for weights in reversed(encoder)]
    clipped_means = np.clip(means, 1 / max(len(means), 100), 0.99)
    if design.inputs.category:
        encoder[0] = rng.normal(0, 0.5, encoder[0].shape)
    else:
        axes = np.linalg.eigh(
            second_moments.reshape(len(means), -1) - np.outer(means, means)
        )[1].T[-latent_dim:]
        encoder[0] = reduce(np.matmul, [*decoder[-2::-1], axes])
        decoder[-1] = encoder[0].T / _SIGMOID_SLOPE
    activations = [
        *["relu"] * len(hidden_widths),
        "linear",
        *["relu"] * len(hidden_widths),
        "sigmoid",
    ]
    preactivations = {
        "relu": _INITIAL_RELU_ACTIVATION,
        "linear": 0.0,
        "sigmoid": np.log(clipped_means / (1 - clipped_means)),
    }
    layers, layer_input = [], means
    for base_weights, activation in zip([*encoder, *decoder], activations, strict=True):
        weights = base_weights + rng.normal(0, 0.05, base_weights.shape)
        target = np.zeros(len(weights)) + preactivations[activation]
        layers.append(Layer(activation, weights, target - weights @ layer_input))
        layer_input = target
    return layers


def _random_orthonormal_matrix(
    rng: np.random.Generator, num_rows: int, num_columns: int
) -> np.ndarray:
    u, _, vt = np.linalg.svd(
        rng.normal(size=(num_rows, num_columns)), full_matrices=False
    )
    return u @ vt


def _run_local_epoch(
    design: NetworkSpec,
    shape: list[Layer],
    state: AdamState,
    schedule: TrainingSchedule,
    epoch: int,
    values: np.ndarray,
) -> np.ndarray:
    """Train on one block for an epoch. Return its mean loss, step count and Adam state, weighted by row count."""
    shuffled = np.random.default_rng([schedule.seed, epoch]).permutation(values)
    num_steps = max(math.ceil(len(values) / schedule.batch_size), schedule.min_steps)
    batches = np.array_split(shuffled, min(num_steps, len(values)))
    input_weights = design.loss_weights()
    total_loss = 0.0
    for batch_index, batch in enumerate(batches):
        loss_and_grad = _compute_loss_and_gradient(
            with_parameters(shape, state.parameters),
            design.inputs,
            batch,
            input_weights,
        )
        progress = (epoch + batch_index / len(batches)) / schedule.epochs
        state = adam_step(
            state,
            loss_and_grad[1:] / len(batch),
            schedule.rate * (1 + math.cos(math.pi * progress)) / 2,
        )
        total_loss += loss_and_grad[0]
    loss_and_steps = [total_loss / len(values), state.steps]
    return len(values) * np.concatenate(
        [loss_and_steps, state.parameters, state.mean, state.variance]
    )
