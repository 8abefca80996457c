"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
# Every Nth example of each class is held out from training to fit the temperature.
CALIBRATION_MODULUS = 5

_TRAINING_STEPS = 3000
_BATCH_SIZE = 256
_LEARNING_RATE = 5e-3
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a linear output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
    """Train on boolean ``labels``. If either class is missing, predict their smoothed mean."""
    num_features = features.shape[1]
    num_positives = int(labels.sum())
    if num_positives in (0, len(labels)):
        bias = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
        empty_params = np.zeros((num_features, 0)), np.zeros(0), np.zeros(0)
        return MLPClassifier(
            np.zeros(num_features), np.ones(num_features), *empty_params, bias
        )

    # Stratify the split so that a rare class's first examples go to the training set.
    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    is_holdout = rank_in_class % CALIBRATION_MODULUS == 0
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    scale = np.where(std > 1e-6, std, 1)
    params = _train((features[~is_holdout] - mean) / scale, labels[~is_holdout])
    network = MLPClassifier(mean, scale, *params)
    if len(set(labels[is_holdout])) < 2:
        return network
    logits = network.logits(features[is_holdout])
    return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017).

    Labels are smoothed as in Platt (1999); otherwise separable data would drive it to zero.
    """
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 300), key=log_loss))


def _train(inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Minimise log loss with Adam and weight decay, and return the weights and biases."""
    rng = np.random.default_rng(0)
    num_features = inputs.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS)
    hidden_biases = np.zeros(HIDDEN_UNITS)
    output_bias = np.zeros(1)
    params = [hidden_weights, hidden_biases, output_weights, output_bias]
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(inputs), size=_BATCH_SIZE)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_biases, 0)
        output_error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_error = np.outer(output_error, output_weights) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
            hidden_error.sum(axis=0),
            output_error @ hidden + _WEIGHT_DECAY * output_weights,
            output_error.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
