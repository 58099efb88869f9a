"""Fitted autoencoders: serialization, row encoding and reconstruction error."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trackloom.functions import vectors
from trackloom.kernels.linear import ordered_product
from trackloom.kernels.network import Layer, forward
from trackloom.operators.blocks import sum_batches
from trackloom.operators.encoding import Vocabulary
from trackloom.operators.evaluation import apply_matrix_udf
from trackloom.session import create_small_dataframe

LAYERS_SCHEMA = """
    layer_name string, network string, layer int, activation string, input_names array<string>,
    weights array<array<double>>, bias array<double>"""

_MAX_VALUES_PER_BATCH = 1 << 21


class InputSpec(NamedTuple):
    """A network's input features: the columns in `names`, or a `category` column one-hot encoded over `names`."""

    names: tuple[str, ...]
    category: str | None = None

    def expand(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand values from Spark into `(input rows, counts)`, where `counts` is a column of row frequencies.

        One-hot rows are yielded in chunks of bounded size, regardless of the category's cardinality.
        """
        if self.category is None:
            yield values, np.ones((1, 1))
            return
        indices, counts = np.unique(values, return_counts=True)
        chunk_size = max(_MAX_VALUES_PER_BATCH // (len(self.names) + 1), 1)
        for start in range(0, len(indices), chunk_size):
            chunk = slice(start, start + chunk_size)
            yield (indices[chunk, None] == np.arange(1, len(self.names) + 1)).astype(
                float
            ), counts[chunk, None]


def prepare_inputs(
    df: DataFrame, inputs: Sequence[InputSpec]
) -> tuple[DataFrame, list[str], list[list[int]]]:
    """Return `df` with helper columns, the distinct input expressions, and each network's indices into them.

    A category is passed as a single number: its 1-based index in `names`, or 0 if it is unknown.
    """
    exprs_by_network = []
    for i, (names, category) in enumerate(inputs):
        if category:
            df = Vocabulary.of_names(df.sparkSession, category, names).encode(
                df, f"_code{i}"
            )
        exprs_by_network.append(
            [f"coalesce(_code{i} + 1, 0)"] if category else vectors.columns(names)
        )
    distinct_exprs = list(
        dict.fromkeys(expr for exprs in exprs_by_network for expr in exprs)
    )
    return (
        df,
        [f"double({expr})" for expr in distinct_exprs],
        [[distinct_exprs.index(expr) for expr in exprs] for exprs in exprs_by_network],
    )


class Autoencoder(NamedTuple):
    """A stack of dense layers whose first half is the encoder. Input rows must have no missing values."""

    name: str
    inputs: InputSpec
    layers: Sequence[Layer]


def encode(
    df: DataFrame, networks: Sequence[Autoencoder], output_col: str
) -> DataFrame:
    """Add the networks' concatenated latent vectors as one array column. Identical inputs give identical vectors."""
    prepared, exprs, input_indices = prepare_inputs(
        df, [network.inputs for network in networks]
    )

    def encode_batch(values: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                _encode_values(network, values[:, indices])
                for network, indices in zip(networks, input_indices, strict=True)
            ]
        )

    return prepared.withColumn(output_col, apply_matrix_udf(encode_batch, exprs)).drop(
        *set(prepared.columns) - set(df.columns)
    )


def _encode_values(network: Autoencoder, values: np.ndarray) -> np.ndarray:
    encoder = network.layers[: len(network.layers) // 2]
    hidden = forward(
        encoder[:1],
        values,
        _one_hot_product if network.inputs.category else ordered_product,
    )[-1]
    return forward(encoder[1:], hidden, ordered_product)[-1]


def _one_hot_product(places: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.pad(matrix, [(1, 0), (0, 0)])[places[:, 0].astype(int)]


def with_row_error(df: DataFrame, network: Autoencoder, output_col: str) -> DataFrame:
    """Add each row's mean squared reconstruction error, for a network with numeric input columns."""

    def compute_mse(values: np.ndarray) -> np.ndarray:
        return np.square(
            forward(network.layers, values, ordered_product)[-1] - values
        ).mean(axis=1, keepdims=True)

    return df.withColumn(
        output_col,
        apply_matrix_udf(compute_mse, vectors.columns(network.inputs.names))[0],
    )


def networks_to_frame(
    spark: SparkSession, networks: Sequence[Autoencoder]
) -> DataFrame:
    """Convert networks to a DataFrame with one row per layer, using the `network_layers` schema."""
    rows = [
        (
            f"{network.name}.{layer_number}",
            network.name,
            layer_number,
            layer.activation,
            list(network.inputs.names) if layer_number == 1 else None,
            layer.weights.tolist(),
            layer.bias.tolist(),
        )
        for network in networks
        for layer_number, layer in enumerate(network.layers, start=1)
    ]
    return create_small_dataframe(spark, rows, LAYERS_SCHEMA)


def networks_from_frame(
    layers_df: DataFrame, categories: Mapping[str, str]
) -> dict[str, Autoencoder]:
    """Load networks keyed by name. `categories` maps each network with a categorical input to its column."""
    networks = {}
    sorted_rows = sorted(layers_df.collect(), key=lambda row: (row.network, row.layer))
    for name, group in groupby(sorted_rows, key=lambda row: row.network):
        rows = list(group)
        layers = [
            Layer(row.activation, np.array(row.weights), np.array(row.bias))
            for row in rows
        ]
        networks[name] = Autoencoder(
            name, InputSpec(tuple(rows[0].input_names), categories.get(name)), layers
        )
    return networks


def squared_errors(network: Autoencoder, values: np.ndarray) -> np.ndarray:
    """Return each feature's squared reconstruction error, summed over a block of unexpanded input values."""
    chunks = network.inputs.expand(values)
    return sum(
        (counts * np.square(forward(network.layers, rows)[-1] - rows)).sum(axis=0)
        for rows, counts in chunks
    )


def reconstruction_errors(
    df: DataFrame, networks: Sequence[Autoencoder], input_weights: Mapping[str, float]
) -> DataFrame:
    """Compute each network's `mse` and `weighted_mse` in a single scan.

    Both divide by rows times features, not by the sum of the weights. Features not in `input_weights` have weight 1.
    """
    df, exprs, input_indices = prepare_inputs(
        df, [network.inputs for network in networks]
    )

    def sum_batch_errors(batch: pa.RecordBatch) -> np.ndarray:
        values = np.column_stack(batch.columns)
        sums = [batch.num_rows]
        for network, indices in zip(networks, input_indices, strict=True):
            errors = squared_errors(network, values[:, indices])
            sums += [
                errors.mean(),
                (
                    errors
                    * [input_weights.get(name, 1.0) for name in network.inputs.names]
                ).mean(),
            ]
        return np.array(sums)

    totals = sum_batches(
        df.selectExpr(*(f"{expr} AS input{i}" for i, expr in enumerate(exprs))),
        sum_batch_errors,
    )
    row_count = round(totals[0]) if len(totals) else 0
    losses = (
        (totals[1:] / row_count).reshape(-1, 2)
        if row_count
        else [(None, None)] * len(networks)
    )
    rows = [
        (network.name, row_count, *metrics)
        for network, metrics in zip(networks, losses, strict=True)
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "network string, row_count bigint, mse double, weighted_mse double",
    )
