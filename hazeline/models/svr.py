"""Linear and kernel support vector regression (SVR).

The objective is half the squared L2 norm of the weights plus C times the epsilon-insensitive loss.
It is minimised by iteratively reweighted least squares (IRLS): each pass bounds every row's loss by
a quadratic and aggregates the resulting normal equations across the cluster. Kernels are
approximated using a given number of landmark rows (the Nyström method; Williams and Seeger, 2001),
since the full kernel matrix grows quadratically with the row count.

The per-row cost of the normal equations is quadratic in the landmark count. On large datasets they
therefore only warm-start BFGS, which uses the full-batch gradient at a cost linear in that count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import FEATURE_COLS, KEY_COLS, LABEL_COL
from hazeline.models.base import PREDICTIONS_COL, predict_in_batches
from hazeline.models.data import VECTOR_COL, TrainingData
from hazeline.models.linear import LinearModel
from hazeline.models.passes import Block, Shards, cache_shards
from hazeline.operators.scoring import SEED
from hazeline.session import run_concurrently

MAX_PASSES = 200
_TOLERANCE = 1e-4
# The smoothing width at the loss's two hinge points decays to this value, in AQI points.
_MIN_SMOOTHING = 0.01
# If the normal equations need over COSTLY_PRODUCTS multiplications, limit IRLS to _COSTLY_PASSES.
COSTLY_PRODUCTS, _COSTLY_PASSES = 10**11, 3
# Rows per chunk, sized so that their kernel values fit in the CPU cache.
_CACHED_ROWS = 192


@dataclass(frozen=True)
class SvrSettings:
    """SVR hyperparameters.

    ``kernel`` is linear, radial, cubic or sigmoid; ``c`` penalises errors beyond ``epsilon``.
    ``landmarks`` is the number of rows used to approximate the kernel, which is exact if all
    training rows are used. The per-row cost of a pass is at most quadratic in this number. The
    default is enough to span the cubic kernel's 364 terms.
    """

    kernel: str
    c: float
    epsilon: float
    landmarks: int = 384


def kernel_matrix(kernel: str, landmarks: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute the kernel between each row of ``x`` and each landmark, with gamma = 1 / n_features."""
    gamma = 1 / x.shape[1]
    if kernel == "radial":
        # Append two columns so that a single matrix product yields the negated squared distances.
        left = np.column_stack([2 * x, -np.vecdot(x, x), -np.ones(len(x))])
        right = np.vstack(
            [landmarks.T, np.ones(len(landmarks)), np.vecdot(landmarks, landmarks)]
        )
        exponents = (gamma * left) @ right
        return np.exp(exponents, out=exponents)
    inner = (gamma * x) @ landmarks.T
    if kernel == "cubic":
        return np.multiply(inner * inner, inner, out=inner)
    if kernel == "sigmoid":
        return np.tanh(inner, out=inner)
    raise ValueError(f"unknown kernel: {kernel}")


def _build_normal_equations(
    expand: Callable[[np.ndarray], np.ndarray],
    coefficients: np.ndarray,
    epsilon: float,
    smoothing: float,
    block: Block,
) -> np.ndarray:
    """Return a block's loss, IRLS right-hand side and Gram matrix as one flat array."""
    design = np.column_stack([np.ones(len(block.y)), expand(block.x)])
    y = block.y
    residual = y - design @ coefficients
    # The loss equals the mean distance to the two hinge points, minus epsilon.
    upper, lower = (
        0.5 / np.maximum(np.abs(residual - e), smoothing) for e in (epsilon, -epsilon)
    )
    rhs = design.T @ (upper * (y - epsilon) + lower * (y + epsilon))
    design *= np.sqrt(upper + lower)[:, None]
    loss = np.maximum(np.abs(residual) - epsilon, 0).sum()
    return np.concatenate([[loss], rhs, (design.T @ design).ravel()])


def _compute_loss_and_gradient(
    expand: Callable[[np.ndarray], np.ndarray],
    coefficients: np.ndarray,
    epsilon: float,
    block: Block,
) -> np.ndarray:
    """Return a block's loss followed by its gradient, using the minimum smoothing width."""
    sums = np.zeros(1 + len(coefficients))
    hinges = np.array([[epsilon], [-epsilon]])
    for start in range(0, len(block.y), _CACHED_ROWS):
        design = expand(block.x[start : start + _CACHED_ROWS])
        residual = (
            block.y[start : start + _CACHED_ROWS]
            - design @ coefficients[1:]
            - coefficients[0]
        )
        slopes = np.clip((residual - hinges) / _MIN_SMOOTHING, -1, 1)
        distances = (
            slopes * (residual - hinges) + (1 - slopes * slopes) * _MIN_SMOOTHING / 2
        )
        residual_grad = (slopes[0] + slopes[1]) / 2
        sums[:2] += distances.sum() / 2 - epsilon * len(residual), -residual_grad.sum()
        sums[2:] -= residual_grad @ design
    return sums


def _descend(
    measure: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    hessian: np.ndarray,
) -> np.ndarray:
    """Run BFGS from ``weights`` and ``hessian``; ``measure`` returns the objective and gradient."""
    inv_hessian, (best_objective, grad), step_size, n_stalled = (
        np.linalg.inv(hessian),
        measure(weights),
        1,
        0,
    )
    is_scaled = False
    for _ in range(MAX_PASSES):
        step = -step_size * inv_hessian @ grad
        objective, new_grad = measure(weights + step)
        n_stalled = (
            n_stalled + 1
            if abs(best_objective - objective) <= best_objective * _TOLERANCE
            else 0
        )
        step_size = 1 if objective < best_objective else step_size / 3
        if objective < best_objective:
            grad_diff = new_grad - grad
            if (curvature := step @ grad_diff) > 0:
                if not is_scaled:
                    inv_hessian = (
                        inv_hessian * curvature / (grad_diff @ inv_hessian @ grad_diff)
                    )
                    is_scaled = True
                transform = np.eye(len(step)) - np.outer(step, grad_diff) / curvature
                inv_hessian = (
                    transform @ inv_hessian @ transform.T
                    + np.outer(step, step) / curvature
                )
            weights = weights + step
            best_objective = objective
            grad = new_grad
        if n_stalled == 2:
            break
    return weights


def _minimize(
    data: TrainingData,
    shards: Shards,
    settings: SvrSettings,
    expand: Callable[[np.ndarray], np.ndarray],
    whitening: np.ndarray,
) -> list[float]:
    """Minimise the SVR objective and return the intercept and coefficients of ``expand``'s columns.

    The coefficients are the product of ``whitening`` and the L2-regularised weights.
    """
    basis = np.zeros(np.add(whitening.shape, 1))
    basis[0, 0], basis[1:, 1:] = 1.0, whitening
    penalty = np.diag([0.0] + [1 / settings.c] * whitening.shape[1])
    weights = np.zeros(len(penalty))
    weights[0], smoothing = data.label_mean, data.label_std
    best_weights, best_objective = weights, np.inf

    def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sums = shards.sum(
            partial(
                _compute_loss_and_gradient, expand, basis @ params, settings.epsilon
            )
        )
        return (
            sums[0] + params @ penalty @ params / 2,
            basis.T @ sums[1:] + penalty @ params,
        )

    for iteration in range(1, MAX_PASSES + 1):
        sums = shards.sum(
            partial(
                _build_normal_equations,
                expand,
                basis @ weights,
                settings.epsilon,
                smoothing,
            )
        )
        (loss,), rhs, gram = np.split(sums, [1, 1 + len(basis)])
        objective = weights[1:] @ weights[1:] / 2 + settings.c * loss
        has_converged = smoothing <= _MIN_SMOOTHING and objective >= best_objective * (
            1 - _TOLERANCE
        )
        if objective < best_objective:
            best_weights, best_objective = weights, objective
        if has_converged:
            break
        hessian = basis.T @ gram.reshape(len(basis), -1) @ basis + penalty
        weights = np.linalg.solve(hessian, basis.T @ rhs)
        if (
            iteration == _COSTLY_PASSES
            and data.train_rows * len(basis) ** 2 > COSTLY_PRODUCTS
        ):
            return (basis @ _descend(evaluate_objective, weights, hessian)).tolist()
        smoothing = max(smoothing / 4, _MIN_SMOOTHING)
    return (basis @ best_weights).tolist()


def fit_linear_svr(data: TrainingData, grid: Sequence[SvrSettings]) -> LinearModel:
    """Fit a linear SVR on the scaled features for each configuration in ``grid``."""
    with cache_shards(data.train, data.train_rows) as shards:
        identity = np.eye(len(FEATURE_COLS))
        return LinearModel(
            [_minimize(data, shards, s, np.asarray, identity) for s in grid]
        )


def linear_objective(
    data: TrainingData, coefficients: Sequence[float], settings: SvrSettings
) -> float:
    """Compute the SVR objective on the training set for the given intercept and weights."""
    row_loss = F.greatest(
        F.abs(F.col(LABEL_COL) - F.col(PREDICTIONS_COL)[0]) - settings.epsilon,
        F.lit(0.0),
    )
    (loss,) = (
        LinearModel([coefficients]).predict(data.train).agg(F.sum(row_loss)).first()
    )
    return sum(weight * weight for weight in coefficients[1:]) / 2 + settings.c * loss


@dataclass(frozen=True)
class KernelSvr:
    """Kernel SVR storing, per configuration, an intercept followed by one coefficient per landmark."""

    grid: Sequence[SvrSettings]
    landmarks: np.ndarray
    coefficients: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, data: TrainingData, grid: Sequence[SvrSettings]) -> KernelSvr:
        shuffled_df = data.train.orderBy(F.xxhash64(F.lit(SEED), *KEY_COLS))
        landmarks = np.array(
            [
                row[VECTOR_COL]
                for row in shuffled_df.take(max(s.landmarks for s in grid))
            ]
        )

        def fit_config(shards: Shards, settings: SvrSettings) -> list[float]:
            config_landmarks = landmarks[: settings.landmarks]
            expand = partial(kernel_matrix, settings.kernel, config_landmarks)
            # The sigmoid kernel has negative eigenvalues; absolute values keep the problem convex.
            eigenvalues, eigenvectors = np.linalg.eigh(expand(config_landmarks))
            keep_mask = np.abs(eigenvalues) > 1e-8 * np.abs(eigenvalues).max()
            whitening = eigenvectors[:, keep_mask] / np.sqrt(
                np.abs(eigenvalues[keep_mask])
            )
            return _minimize(data, shards, settings, expand, whitening)

        with cache_shards(data.train, data.train_rows) as shards:
            coefficients = run_concurrently(
                data.table.sparkSession, partial(fit_config, shards), grid
            )
        return cls(grid, landmarks, coefficients)

    def predict(self, rows: DataFrame) -> DataFrame:
        def predict_batch(x: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    intercept
                    + kernel_matrix(s.kernel, self.landmarks[: s.landmarks], x)
                    @ weights
                    for s, (intercept, *weights) in zip(self.grid, self.coefficients)
                ]
            )

        return predict_in_batches(rows, predict_batch)

    def save(self, folder: str, config: int) -> dict[str, Any]:
        return {
            "settings": asdict(self.grid[config]),
            "landmarks": self.landmarks.tolist(),
            "coefficients": self.coefficients[config],
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> KernelSvr:
        settings = SvrSettings(**state["settings"])
        return cls([settings], np.array(state["landmarks"]), [state["coefficients"]])
