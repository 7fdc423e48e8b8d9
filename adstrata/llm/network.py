"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

HIDDEN_UNITS = 32
BATCH_SIZE = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.003
# Stop after EARLY_STOPPING_PATIENCE consecutive checks fail to cut validation loss by TOLERANCE.
STEPS_PER_CHECK = 50
EARLY_STOPPING_PATIENCE = 8
TOLERANCE = 1e-4
# Hold out every Nth row of each class for early stopping and calibration.
VALIDATION_MODULUS = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)

# Hidden layer weights and biases, followed by output layer weights and bias.
Layers = list[np.ndarray]


@dataclass(frozen=True)
class MLPClassifier:
    """A fitted network, with the centre and scale used to standardise its inputs."""

    centre: np.ndarray
    scale: float
    layers: Layers
    temperature: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        inputs = (features - self.centre) / self.scale
        return _sigmoid(_forward(self.layers, inputs)[1] / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> MLPClassifier:
    """Fit a classifier to binary (0 or 1) labels.

    A validation split needs at least two rows per class. With fewer, the model predicts the
    Laplace-smoothed positive rate for every row.
    """
    n_features = features.shape[1]
    n_positive = int(labels.sum())
    n_negative = len(labels) - n_positive
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, np.sqrt(2 / n_features), (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.log([(n_positive + 1) / (n_negative + 1)]),
    ]
    if min(n_positive, n_negative) < 2:
        return MLPClassifier(np.zeros(n_features), 1.0, layers, 1.0)

    centre = features.mean(axis=0, dtype=float)
    scale = float((features - centre).std()) or 1.0
    inputs = (features - centre) / scale
    val_mask = np.zeros(len(labels), bool)
    for label in (0, 1):
        val_mask[np.flatnonzero(labels == label)[::VALIDATION_MODULUS]] = True

    best_loss, n_stalled_checks = np.inf, 0
    for trained_layers in _run_adam(layers, inputs[~val_mask], labels[~val_mask], rng):
        loss = _log_loss(
            _forward(trained_layers, inputs[val_mask])[1], labels[val_mask]
        )
        if loss < best_loss - TOLERANCE:
            layers = trained_layers
            best_loss = loss
            n_stalled_checks = 0
        elif (n_stalled_checks := n_stalled_checks + 1) == EARLY_STOPPING_PATIENCE:
            break
    temperature = fit_temperature(
        _forward(layers, inputs[val_mask])[1], labels[val_mask]
    )
    return MLPClassifier(centre, scale, layers, temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of the scaled logits.

    Labels are smoothed as in Platt scaling, so that a small, perfectly classified sample does not
    push the probabilities to 0 and 1.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: _log_loss(logits / temperature, targets),
        )
    )


def _run_adam(
    layers: Layers, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[Layers]:
    """Run Adam on random mini-batches indefinitely, yielding layers every `STEPS_PER_CHECK` steps."""
    first_moments, second_moments = [0.0] * len(layers), [0.0] * len(layers)
    for step in count(1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        grads = _compute_gradients(layers, inputs[batch_indices], labels[batch_indices])
        first_moments = [0.9 * m + 0.1 * grad for m, grad in zip(first_moments, grads)]
        second_moments = [
            0.999 * v + 0.001 * grad**2 for v, grad in zip(second_moments, grads)
        ]
        step_size = LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        layers = [
            layer - step_size * m / (np.sqrt(v) + 1e-8)
            for layer, m, v in zip(layers, first_moments, second_moments)
        ]
        if step % STEPS_PER_CHECK == 0:
            yield layers


def _forward(layers: Layers, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a forward pass and return the hidden activations and the logits."""
    hidden_weights, hidden_biases, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    layers: Layers, inputs: np.ndarray, labels: np.ndarray
) -> Layers:
    hidden_weights, _, output_weights, _ = layers
    hidden, logits = _forward(layers, inputs)
    errors = (_sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - targets * logits))
