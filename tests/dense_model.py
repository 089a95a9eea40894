"""Dense NumPy reference implementation of a stored model's forward and backward passes."""

from collections.abc import Mapping, Sequence

import numpy as np

LAYERS = ("w1", "b1", "w2", "b2", "w3", "b3")


def dense_inputs(model: Mapping, rows: Sequence[Sequence[float | None]]) -> np.ndarray:
    inputs = []
    for row in rows:
        imputed = [
            fill if value is None else float(value)
            for value, fill in zip(row, model["fills"])
        ]
        categorical = imputed[:4] + imputed[5:]
        one_hot = [
            value == level
            for value, levels in zip(categorical, model["categories"])
            for level in levels
        ]
        scaled_surcharge = (imputed[4] - model["surcharge_mean"]) / model[
            "surcharge_scale"
        ]
        inputs.append([scaled_surcharge, *one_hot] if model["encoded"] else imputed)
    return np.array(inputs, float).reshape(len(rows), len(model["w1"]))


def dense_predictions(
    model: Mapping, rows: Sequence[Sequence[float | None]]
) -> np.ndarray:
    w1, b1, w2, b2, w3, b3 = (np.array(model[layer]) for layer in LAYERS)
    return (
        np.tanh(np.maximum(0, dense_inputs(model, rows) @ w1 + b1) @ w2 + b2) @ w3 + b3
    )


def dense_gradient(
    model: Mapping, rows: Sequence[Sequence[float | None]], labels: np.ndarray
) -> dict:
    """Return the gradient of the mean squared error for each layer's weights and biases."""
    w1, b1, w2, b2, w3, b3 = (np.array(model[layer]) for layer in LAYERS)
    x = dense_inputs(model, rows)
    h1 = np.maximum(0, x @ w1 + b1)
    h2 = np.tanh(h1 @ w2 + b2)
    d3 = 2 * (h2 @ w3 + b3 - labels) / len(labels)
    d2 = np.outer(d3, w3) * (1 - h2**2)
    d1 = d2 @ w2.T * (h1 > 0)
    return dict(
        zip(LAYERS, (x.T @ d1, d1.sum(0), h1.T @ d2, d2.sum(0), h2.T @ d3, d3.sum()))
    )
