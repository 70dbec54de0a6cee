"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from math import ceil

import numpy as np

from stillwatch.llm.arrays import sigmoid
from stillwatch.llm.training import Adam

HIDDEN_UNITS = 64

_CALIBRATION_SHARE = 0.2
_BATCH_SIZE = 128
_EPOCHS = 15
_MIN_STEPS = 600
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.2, 20, 201)


class CalibratedMLP:
    """An MLP with standardized inputs, one ReLU layer, and a logit divided by ``temperature``.

    The weights are fitted on 80% of the examples and the temperature on the rest. If either class
    is missing from the training data, every prediction is the smoothed positive rate.
    """

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        positives = int(labels.sum())
        self.temperature = 1.0
        self._centre = np.zeros(n_features)
        self._scale = np.ones(n_features)
        self._parameters = [
            rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.log([(positives + 1) / (len(labels) - positives + 1)]),
        ]
        if 0 < positives < len(labels):
            self._centre = inputs.mean(axis=0)
            self._scale = inputs.std(axis=0) + 1e-4
            held_out = np.zeros(len(labels), dtype=bool)
            for label in (0, 1):
                class_indices = rng.permutation(np.flatnonzero(labels == label))
                held_out[
                    class_indices[: int(_CALIBRATION_SHARE * len(class_indices))]
                ] = True
            self._train(inputs[~held_out], labels[~held_out], rng)
            self.temperature = fit_temperature(
                self._forward(inputs[held_out])[-1], labels[held_out]
            )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``inputs``."""
        return sigmoid(self._forward(inputs)[-1] / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights, biases, output_weights, output_bias = self._parameters
        standardized = (inputs - self._centre) / self._scale
        hidden = np.maximum(standardized @ weights + biases, 0)
        return standardized, hidden, hidden @ output_weights + output_bias

    def _train(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        weights, _, output_weights, _ = self._parameters
        optimizer = Adam(self._parameters, _LEARNING_RATE)
        for _ in range(max(ceil(_EPOCHS * len(labels) / _BATCH_SIZE), _MIN_STEPS)):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            standardized, hidden, logits = self._forward(inputs[batch])
            error = (sigmoid(logits) - labels[batch]) / _BATCH_SIZE
            hidden_error = np.outer(error, output_weights) * (hidden > 0)
            gradients = [
                standardized.T @ hidden_error + _WEIGHT_DECAY * weights,
                hidden_error.sum(axis=0),
                error @ hidden + _WEIGHT_DECAY * output_weights,
                error.sum(keepdims=True),
            ]
            optimizer.step(gradients)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class is missing.

    Labels are smoothed following Platt (1999) to avoid overconfidence on small, separable samples.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    if not positives or not negatives:
        return 1.0
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(_TEMPERATURES, key=loss))
