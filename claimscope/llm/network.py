"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from claimscope.llm.arrays import sigmoid

HIDDEN_UNITS = 32
STEPS = 3000
BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.001
# Every nth row is held out from training to fit the temperature.
CALIBRATION_STRIDE = 5

# Decay rates (beta1, beta2) for Adam's first and second moment estimates.
_ADAM_DECAYS = 0.9, 0.999


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train on already shuffled rows. With empty input, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        mean, std = (
            (inputs.mean(0), inputs.std(0))
            if len(inputs)
            else np.zeros((2, n_features))
        )
        network = cls(
            mean,
            np.where(std > 1e-6, std, 1),
            rng.normal(0, 1 / np.sqrt(n_features), (n_features, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        is_holdout = np.arange(1, len(inputs) + 1) % CALIBRATION_STRIDE == 0
        if len(inputs):
            network._descend(inputs[~is_holdout], labels[~is_holdout], rng)
        temperature = fit_temperature(
            network._forward(inputs[is_holdout])[-1], labels[is_holdout]
        )
        return replace(network, temperature=temperature)

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self._forward(inputs)[-1] / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled_inputs = (inputs - self.center) / self.scale
        hidden = np.maximum(scaled_inputs @ self.hidden_weights + self.hidden_bias, 0)
        return scaled_inputs, hidden, hidden @ self.output_weights + self.output_bias

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        scaled_inputs, hidden, logits = self._forward(inputs)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output_weights) * (hidden > 0)
        return [
            scaled_inputs.T @ grad_hidden + WEIGHT_DECAY * self.hidden_weights,
            grad_hidden.sum(0),
            hidden.T @ grad_logits + WEIGHT_DECAY * self.output_weights,
            grad_logits.sum(keepdims=True),
        ]

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise the cross-entropy loss with Adam, updating the parameters in place."""
        params = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        moments = [np.zeros((2, *param.shape)) for param in params]
        beta1, beta2 = _ADAM_DECAYS
        for step in range(1, STEPS + 1):
            batch_idx = rng.integers(len(labels), size=BATCH_ROWS)
            bias_correction = np.sqrt(1 - beta2**step) / (1 - beta1**step)
            step_size = LEARNING_RATE * (1 - step / STEPS) * bias_correction
            gradients = self._gradients(inputs[batch_idx], labels[batch_idx])
            for param, (first_moment, second_moment), gradient in zip(
                params, moments, gradients
            ):
                first_moment += (1 - beta1) * (gradient - first_moment)
                second_moment += (1 - beta2) * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out logits, or 1 if empty.

    Label smoothing adds one pseudo-error to avoid overconfidence on a perfectly classified sample.
    """
    if len(logits) == 0:
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    temperatures = np.geomspace(1 / 16, 16, 129)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
