"""Forward pass, gradient and Adam update of a small dense autoencoder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from trackloom.kernels.linear import fast_product

# Adam hyperparameters (Kingma and Ba, 2015), and the L2 penalty that is added to every gradient.
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-8
WEIGHT_DECAY = 1e-8


class Layer(NamedTuple):
    """A dense layer with "relu", "linear" or "sigmoid" activation.

    Output i is `activation(bias[i] + weights[i] @ input)`.
    """

    activation: str
    weights: np.ndarray
    bias: np.ndarray


class AdamState(NamedTuple):
    """Flattened weights and biases, with the optimiser's first and second moment estimates and step count."""

    parameters: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    steps: float


def flatten(layers: Sequence[Layer]) -> np.ndarray:
    """Flatten the layers' weights and biases into one vector."""
    return np.concatenate(
        [param.ravel() for layer in layers for param in (layer.weights, layer.bias)]
    )


def with_parameters(layers: Sequence[Layer], parameters: np.ndarray) -> list[Layer]:
    """Rebuild layers of the same shapes from a parameter vector produced by `flatten`."""
    new_layers, start = [], 0
    for activation, weights, bias in layers:
        mid = start + weights.size
        end = mid + bias.size
        new_layers.append(
            Layer(
                activation,
                parameters[start:mid].reshape(weights.shape),
                parameters[mid:end],
            )
        )
        start = end
    return new_layers


def forward(
    layers: Sequence[Layer], inputs: np.ndarray, matmul: Callable = fast_product
) -> list[np.ndarray]:
    """Run a forward pass and return the inputs followed by each layer's activations."""
    activations = [inputs]
    for activation, weights, bias in layers:
        output = matmul(activations[-1], weights.T) + bias
        if activation == "relu":
            output = np.maximum(output, 0)
        elif activation == "sigmoid":
            output = 1 / (1 + np.exp(-np.maximum(output, -700)))
        activations.append(output)
    return activations


def loss_gradient(
    layers: Sequence[Layer], inputs: np.ndarray, loss_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted squared error summed over rows and features, and its gradient in `flatten` order."""
    activations = forward(layers, np.asfortranarray(inputs))
    error = activations[-1] - activations[0]
    delta, gradients = 2 * loss_weights * error, []
    loss = float(np.einsum("ij,ij", delta, error)) / 2
    for layer, layer_input, layer_output in reversed(
        list(zip(layers, activations, activations[1:], strict=False))
    ):
        if layer.activation == "relu":
            delta = delta * (layer_output > 0)
        elif layer.activation == "sigmoid":
            delta = delta * layer_output * (1 - layer_output)
        gradients.insert(
            0, Layer(layer.activation, delta.T @ layer_input, delta.sum(axis=0))
        )
        delta = fast_product(delta, layer.weights)
    return loss, flatten(gradients)


def init_adam(layers: Sequence[Layer]) -> AdamState:
    """Create the initial optimiser state."""
    parameters = flatten(layers)
    return AdamState(
        parameters, np.zeros_like(parameters), np.zeros_like(parameters), 0
    )


def adam_step(
    state: AdamState, gradient: np.ndarray, learning_rate: float
) -> AdamState:
    """Apply one Adam update with bias correction and weight decay."""
    gradient = gradient + WEIGHT_DECAY * state.parameters
    steps = state.steps + 1
    mean = BETA_1 * state.mean + (1 - BETA_1) * gradient
    variance = BETA_2 * state.variance + (1 - BETA_2) * gradient**2
    update = (
        mean / (1 - BETA_1**steps) / (np.sqrt(variance / (1 - BETA_2**steps)) + EPSILON)
    )
    return AdamState(state.parameters - learning_rate * update, mean, variance, steps)
