"""A two-layer binary classifier calibrated with temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
CALIBRATION_EVERY = 5

_STEPS = 3000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4
_POOL_DROPOUT = 0.25
_TEMPERATURE_BOUNDS = (0.05, 20.0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and one output.

    Inputs are clipped to the ``limits`` seen in training to prevent extrapolation.
    """

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    limits: tuple = (-np.inf, np.inf)
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and logits."""
        inputs = (features.clip(*self.limits) - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each row."""
        return sigmoid(self.layers(features)[2] / self.temperature)


def _compute_gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    inputs, hidden, logits = network.layers(features)
    logit_grads = (sigmoid(logits) - labels) / len(labels)
    hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grads + _WEIGHT_DECAY * network.hidden_weights,
        hidden_grads.sum(axis=0),
        hidden.T @ logit_grads + _WEIGHT_DECAY * network.output_weights,
        logit_grads.sum(keepdims=True),
    ]


def _train_with_adam(
    network: Network,
    features: np.ndarray,
    labels: np.ndarray,
    pool_sizes: Sequence[int],
) -> None:
    """Minimise log loss with Adam, updating the network in place.

    Dropout is applied to whole feature groups so that the network learns from each of them.
    """
    rng = np.random.RandomState(1)
    parameters = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, _STEPS + 1):
        batch = rng.randint(len(labels), size=_BATCH_ROWS)
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        is_dropped = rng.random_sample((_BATCH_ROWS, len(pool_sizes))) < _POOL_DROPOUT
        inputs = np.where(
            is_dropped.repeat(pool_sizes, axis=1), network.centre, features[batch]
        )
        gradients = _compute_gradients(network, inputs, labels[batch])
        for parameter, (mean, mean_square), gradient in zip(
            parameters, moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            parameter -= lr * mean / (np.sqrt(mean_square) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss (Guo et al., 2017) by bisection.

    Labels are smoothed as in Platt (1999). Otherwise a perfectly classified set would drive the
    temperature to zero.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    low, high = _TEMPERATURE_BOUNDS
    while high / low > 1 + 1e-9:
        middle = (low * high) ** 0.5
        is_overconfident = (sigmoid(logits / middle) - targets) @ logits > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high


def fit_network(
    features: np.ndarray, labels: np.ndarray, pool_sizes: Sequence[int]
) -> Network:
    """Train on shuffled rows, holding out every fifth row of each class for calibration.

    ``pool_sizes`` gives the width of each feature group. Groups are scaled to the same total
    variance, so a wide group cannot dominate a single informative feature when labels are scarce.
    With fewer than two distinct labels, the network predicts the smoothed positive rate for every
    row, or 0.5 if there are no labels.
    """
    n_inputs = features.shape[1]
    prior = (labels.sum() + 1) / (len(labels) + 2)
    network = Network(
        centre=np.zeros(n_inputs),
        scale=np.ones(n_inputs),
        hidden_weights=np.random.RandomState(0).normal(
            0, n_inputs**-0.5, (n_inputs, HIDDEN_UNITS)
        ),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.array([np.log(prior / (1 - prior))]),
    )
    if len(np.unique(labels)) < 2:
        return network
    is_holdout = np.zeros(len(labels), dtype=bool)
    for class_mask in (labels < 0.5, labels >= 0.5):
        is_holdout[
            np.flatnonzero(class_mask)[CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY]
        ] = True
    scale = (features.std(axis=0) + 1e-3) * np.sqrt(np.repeat(pool_sizes, pool_sizes))
    limits = features.min(axis=0), features.max(axis=0)
    network = replace(network, centre=features.mean(axis=0), scale=scale, limits=limits)
    _train_with_adam(network, features[~is_holdout], labels[~is_holdout], pool_sizes)
    if not is_holdout.any():
        return network
    logits = network.layers(features[is_holdout])[2]
    return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))
