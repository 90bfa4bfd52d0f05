"""Multilayer perceptrons for regression, which Spark ML offers only for classification.

As in Spark ML, each L-BFGS step uses the full-batch gradient. Per-block gradients are quantised so
that they sum exactly, which makes training reproducible on any cluster. All configurations share
each pass over the data, and the label is standardised during training.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hazeline.columns import FEATURE_COLS
from hazeline.models.base import predict_in_batches
from hazeline.models.data import TrainingData
from hazeline.models.passes import Block, cache_shards, quantize_for_sum
from hazeline.operators.scoring import SEED

# Number of previous steps used to estimate the curvature.
_LBFGS_HISTORY_SIZE = 30


@dataclass(frozen=True)
class NetworkSettings:
    """Hidden layer sizes, activation function (relu or tanh) and L2 penalty strength.

    Training stops after ``max_passes``, or early once the last ``patience`` passes have together
    reduced the mean squared error by less than ``tolerance`` times the label variance.
    """

    hidden_layers: Sequence[int]
    activation: str
    alpha: float
    max_passes: int = 1_000
    patience: int = 20
    tolerance: float = 0.005

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The shape of each layer's weight matrix, whose last row is the bias."""
        return [
            (n_in + 1, n_out)
            for n_in, n_out in pairwise([len(FEATURE_COLS), *self.hidden_layers, 1])
        ]

    def initial_weights(self) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        return np.concatenate(
            [
                rng.uniform(-1, 1, n_in * n_out) * math.sqrt(6 / (n_in + n_out))
                for n_in, n_out in self.shapes
            ]
        )

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the flat weights into one matrix view per layer."""
        offsets = np.cumsum([n_in * n_out for n_in, n_out in self.shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, offsets), self.shapes)
        ]

    def forward(self, layers: Sequence[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the input followed by each layer's output."""
        outputs = [x]
        for layer in layers[:-1]:
            z = outputs[-1] @ layer[:-1]
            z += layer[-1]
            is_relu = self.activation == "relu"
            outputs.append(z.clip(0, np.inf, out=z) if is_relu else np.tanh(z, out=z))
        return [*outputs, outputs[-1] @ layers[-1][:-1] + layers[-1][-1]]

    def error(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return half the sum of squared errors, followed by its gradient, as one vector."""
        layers = self.layers(weights)
        *inputs, predicted = self.forward(layers, x)
        delta = residuals = predicted - y[:, None]
        gradients = []
        for layer, layer_input in zip(reversed(layers), reversed(inputs)):
            gradients += [delta.sum(axis=0), (layer_input.T @ delta).ravel()]
            if layer_input is not x:
                derivative = (
                    layer_input > 0
                    if self.activation == "relu"
                    else 1 - layer_input * layer_input
                )
                # For a single column, broadcasting is much faster than a matrix product.
                weights_t = layer[:-1].T
                delta = delta * weights_t if len(weights_t) == 1 else delta @ weights_t
                delta *= derivative
        return np.concatenate([[(residuals * residuals).sum() / 2], *gradients[::-1]])

    def penalty(self, weights: np.ndarray) -> np.ndarray:
        """Return half the L2 penalty, followed by its gradient. Biases are not penalised."""
        penalized = weights.copy()
        for layer in self.layers(penalized):
            layer[-1] = 0
        return self.alpha * np.append(
            _deterministic_dot(penalized, penalized) / 2, penalized
        )


def _deterministic_dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product whose rounding, unlike ``a @ b``, is independent of thread count."""
    return (a * b).sum()


class _LbfgsOptimizer:
    """L-BFGS optimiser for one network. Backtracks when a step does not reduce the loss."""

    def __init__(self, settings: NetworkSettings):
        self.settings = settings
        self.best = self.trial = settings.initial_weights()
        self.gradient = None
        self.losses = [math.inf]
        self.steps = deque(maxlen=_LBFGS_HISTORY_SIZE)

    @property
    def is_over(self) -> bool:
        settings = self.settings
        recent_losses = self.losses[-self.settings.patience - 1 :]
        converged = (
            len(recent_losses) > 1
            and 2 * (recent_losses[0] - recent_losses[-1]) < settings.tolerance
        )
        return converged or len(self.losses) > settings.max_passes

    def learn(self, loss_and_grad: np.ndarray, n_rows: int) -> None:
        """Choose the next ``trial`` weights from the summed loss and gradient of the current ones."""
        (loss,), gradient = np.split(
            (loss_and_grad + self.settings.penalty(self.trial)) / n_rows, [1]
        )
        step = self.trial - self.best
        improved = loss < self.losses[-1]
        self.losses.append(loss if improved else self.losses[-1])
        if not improved:
            self.trial = self.best + step / 3
            return
        if step.any() and _deterministic_dot(step, gradient - self.gradient) > 0:
            self.steps.append((step, gradient - self.gradient))
        self.best, self.gradient = self.trial, gradient
        self.trial = self.best - self._newton_step()

    def _newton_step(self) -> np.ndarray:
        if not self.steps:
            return self.gradient / max(
                1.0, math.sqrt(_deterministic_dot(self.gradient, self.gradient))
            )
        direction, alphas = self.gradient.copy(), []
        for step, grad_diff in reversed(self.steps):
            alphas.append(
                _deterministic_dot(step, direction)
                / _deterministic_dot(step, grad_diff)
            )
            direction -= alphas[-1] * grad_diff
        step, grad_diff = self.steps[-1]
        direction *= _deterministic_dot(step, grad_diff) / _deterministic_dot(
            grad_diff, grad_diff
        )
        for step, grad_diff in self.steps:
            direction += (
                alphas.pop()
                - _deterministic_dot(grad_diff, direction)
                / _deterministic_dot(step, grad_diff)
            ) * step
        return direction


def _compute_block_errors(
    trials: Sequence[tuple[NetworkSettings, np.ndarray]],
    mean: float,
    std: float,
    block: Block,
) -> np.ndarray:
    x = block.x.astype(np.float32)
    y = ((block.y - mean) / std).astype(np.float32)
    return quantize_for_sum(
        np.concatenate([net.error(weights, x, y) for net, weights in trials]), 16
    )


@dataclass(frozen=True)
class NeuralNetworks:
    """Fitted networks, stored as one flat weight vector per configuration."""

    grid: Sequence[NetworkSettings]
    weights: Sequence[np.ndarray]

    @classmethod
    def fit(cls, data: TrainingData, grid: Sequence[NetworkSettings]) -> NeuralNetworks:
        optimizers = list(map(_LbfgsOptimizer, grid))
        with cache_shards(data.train, data.train_rows) as shards:
            while active := [opt for opt in optimizers if not opt.is_over]:
                trials = [
                    (opt.settings, opt.trial.astype(np.float32)) for opt in active
                ]
                sums = shards.sum(
                    partial(
                        _compute_block_errors, trials, data.label_mean, data.label_std
                    )
                )
                for opt in active:
                    loss_and_grad, sums = np.split(sums, [len(opt.trial) + 1])
                    opt.learn(loss_and_grad, data.train_rows)
        # Undo the label standardisation in the output layer so that predictions are in AQI units.
        for opt in optimizers:
            output_layer = opt.settings.layers(opt.best)[-1]
            output_layer *= data.label_std
            output_layer[-1] += data.label_mean
        return cls(grid, [opt.best for opt in optimizers])

    def predict(self, rows: DataFrame) -> DataFrame:
        def predict_batch(x: np.ndarray) -> np.ndarray:
            networks = zip(self.grid, self.weights)
            return np.hstack(
                [net.forward(net.layers(weights), x)[-1] for net, weights in networks]
            )

        return predict_in_batches(rows, predict_batch)

    def save(self, folder: str, config: int) -> dict[str, Any]:
        return {
            "settings": asdict(self.grid[config]),
            "weights": self.weights[config].tolist(),
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> NeuralNetworks:
        return cls([NetworkSettings(**state["settings"])], [np.array(state["weights"])])
