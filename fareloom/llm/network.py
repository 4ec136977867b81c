"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 256
_STEPS = 1500
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4

# Hold out every fifth row from training to fit the temperature (Guo et al., 2017).
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.2, 20, 201)


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one ReLU hidden layer and a single output logit."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1, computed independently for each row."""
        inputs = (features - self.center) / self.scale
        hidden = np.einsum("ri,ih->rh", inputs, self.hidden_weights) + self.hidden_bias
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    n_hidden: int,
    seed: int,
    target_std: np.ndarray | float = 1.0,
) -> Network:
    """Fit a network, scaling the features to the standard deviations in ``target_std``.

    Rows must already be in random order. If the training split lacks either class, the network
    predicts the smoothed positive rate for every row.
    """
    features, n_features = features.astype(np.float64), features.shape[1]
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    if len(np.unique(labels[~is_holdout])) < 2:
        prior = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        zero_params = np.zeros((n_features, 1)), np.zeros(1), np.zeros(1)
        return Network(np.zeros(n_features), np.ones(n_features), *zero_params, prior)
    center = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) / target_std
    inputs = (features[~is_holdout] - center) / scale
    network = Network(
        center, scale, *_train_with_adam(inputs, labels[~is_holdout], n_hidden, seed)
    )
    logits = network.logits(features[is_holdout])
    return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if ``labels`` is empty.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on perfectly classified rows.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, n_hidden: int, seed: int
) -> list[np.ndarray]:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    parameters = [
        rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, n_hidden**-0.5, n_hidden),
        np.zeros(1),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(inputs[batch] @ hidden_weights + hidden_bias, 0)
        errors = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch]
        ) / _BATCH_ROWS
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        gradients = [
            inputs[batch].T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        ]
        rate = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (mean, mean_sq) in zip(
            parameters, gradients, moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            param -= rate * mean / (np.sqrt(mean_sq) + 1e-8)
    return parameters


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
