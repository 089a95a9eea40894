"""Per-batch NumPy operations for the neural network: forward pass, backpropagation and Adam updates."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Architecture: inputs, a ReLU layer with dropout, a tanh layer and one linear output.
RELU_UNITS = 32
DROPOUT = 0.1
TANH_UNITS = 64

# Standard Adam hyperparameters (Kingma and Ba, 2015).
LEARNING_RATE = 0.001
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7

# BLAS libraries may round the trailing rows of a matrix differently in the last bit. Predicting in fixed-size
# blocks, a multiple of their tile sizes, ensures that identical features produce identical predictions.
BLOCK_ROWS = 384


class Inputs(NamedTuple):
    """A sparse input batch: row ``i`` has ``values[i, k]`` at index ``slots[i, k]`` and zeros elsewhere."""

    slots: np.ndarray
    values: np.ndarray

    def take(self, row_indices: slice | np.ndarray) -> "Inputs":
        return Inputs(self.slots[row_indices], self.values[row_indices])


class Network:
    """A feed-forward network with all weights and biases in a flat ``parameters`` vector and named layer views."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        fixed_sizes = [RELU_UNITS, RELU_UNITS * TANH_UNITS, TANH_UNITS, TANH_UNITS, 1]
        offsets = np.cumsum([len(parameters) - sum(fixed_sizes), *fixed_sizes[:-1]])
        w1, self.b1, w2, self.b2, self.w3, self.b3 = np.split(parameters, offsets)
        self.w1 = w1.reshape(-1, RELU_UNITS)
        self.w2 = w2.reshape(RELU_UNITS, TANH_UNITS)

    def __reduce__(self) -> tuple:
        return Network, (self.parameters,)

    @classmethod
    def from_layers(cls, *layers: object) -> "Network":
        """Build a network from ``w1, b1, w2, b2, w3, b3``."""
        return cls(
            np.concatenate([np.ravel(layer) for layer in layers], dtype=np.float64)
        )

    @classmethod
    def untrained(cls, input_dim: int, seed: int) -> "Network":
        """Initialise a network with Glorot-uniform weights and zero biases."""
        rng = np.random.default_rng(seed)
        layers = []
        for fan_in, fan_out in (
            (input_dim, RELU_UNITS),
            (RELU_UNITS, TANH_UNITS),
            (TANH_UNITS, 1),
        ):
            limit = np.sqrt(6 / (fan_in + fan_out))
            layers += [rng.uniform(-limit, limit, (fan_in, fan_out)), np.zeros(fan_out)]
        return cls.from_layers(*layers)

    def predict(self, inputs: Inputs) -> np.ndarray:
        """Return the prediction for each row, with dropout disabled."""
        row_count = len(inputs.slots)
        outputs = np.empty(row_count)
        for start in range(0, row_count, BLOCK_ROWS):
            row_indices = np.arange(start, start + BLOCK_ROWS).clip(max=row_count - 1)
            outputs[row_indices] = self._forward(inputs.take(row_indices))[-1]
        return outputs

    def error_and_gradient(
        self, inputs: Inputs, labels: np.ndarray, rng: np.random.Generator | None = None
    ) -> tuple[float, np.ndarray]:
        """Return the sum of squared errors and its gradient. Dropout is applied if ``rng`` is provided."""
        dropout_mask = (
            (rng.random((len(labels), RELU_UNITS)) >= DROPOUT) / (1 - DROPOUT)
            if rng
            else 1.0
        )
        relu, tanh, outputs = self._forward(inputs, dropout_mask)
        errors = outputs - labels
        grad_output = 2 * errors
        grad_tanh = grad_output[:, None] * self.w3 * (1 - tanh * tanh)
        grad_relu = (grad_tanh @ self.w2.T) * (relu > 0) * dropout_mask
        w1_indices = inputs.slots[:, :, None] * RELU_UNITS + np.arange(RELU_UNITS)
        w1_grad_terms = inputs.values[:, :, None] * grad_relu[:, None, :]
        gradients = (
            np.bincount(
                w1_indices.ravel(), w1_grad_terms.ravel(), minlength=self.w1.size
            ),
            grad_relu.sum(axis=0),
            (relu.T @ grad_tanh).ravel(),
            grad_tanh.sum(axis=0),
            grad_output @ tanh,
            grad_output.sum(keepdims=True),
        )
        return float(errors @ errors), np.concatenate(gradients)

    def _forward(
        self, inputs: Inputs, dropout_mask: np.ndarray | float = 1.0
    ) -> tuple[np.ndarray, ...]:
        weighted_sum = np.einsum(
            "rk,rku->ru", inputs.values, self.w1.take(inputs.slots, axis=0)
        )
        relu = np.maximum(weighted_sum + self.b1, 0) * dropout_mask
        tanh = np.tanh(relu @ self.w2 + self.b2)
        return relu, tanh, (tanh * self.w3).sum(axis=1) + self.b3


@dataclass
class Adam:
    """Adam optimiser. ``state`` stacks the parameters, first moments and second moments after ``steps`` updates."""

    state: np.ndarray
    steps: float = 0

    @classmethod
    def start(cls, network: Network) -> "Adam":
        zeros = np.zeros_like(network.parameters)
        return cls(np.stack([network.parameters, zeros, zeros]))

    @property
    def network(self) -> Network:
        """The current network. It shares memory with ``state``, so it reflects later updates."""
        return Network(self.state[0])

    def update(self, gradient: np.ndarray, rate: float = LEARNING_RATE) -> None:
        """Apply one Adam step in place. Reuses a single buffer because it runs once per mini-batch."""
        parameters, first_moment, second_moment = self.state
        self.steps += 1
        buffer = gradient * (1 - BETA_1)
        first_moment *= BETA_1
        first_moment += buffer
        second_moment *= BETA_2
        second_moment += np.multiply(
            np.square(gradient, out=buffer), 1 - BETA_2, out=buffer
        )
        # Both bias corrections are applied through the epsilon and learning rate scalars.
        bias_correction = math.sqrt(1 - BETA_2**self.steps)
        np.add(
            np.sqrt(second_moment, out=buffer), EPSILON * bias_correction, out=buffer
        )
        np.divide(first_moment, buffer, out=buffer)
        parameters -= np.multiply(
            buffer, rate * bias_correction / (1 - BETA_1**self.steps), out=buffer
        )
