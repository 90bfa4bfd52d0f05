"""Least squares, ridge, lasso and elastic net.

All four depend on the data only through the Gram matrix of the features and label. It is computed
in one pass, after which each configuration is a twelve-dimensional problem.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import FEATURE_COLS, LABEL_COL
from hazeline.functions.numeric import sql_double
from hazeline.models.base import PREDICTIONS_COL
from hazeline.models.data import VECTOR_COL, TrainingData, feature_vector_columns
from hazeline.operators.scoring import TRAIN
from hazeline.operators.statistics import compute_gram_matrix

MAX_ITERATIONS = 5_000
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class RidgePenalty:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights.

    With ``alpha`` 0 this is ordinary least squares, using the minimum-norm solution if not unique.
    """

    alpha: float

    def solve(self, gram: np.ndarray, target: np.ndarray, n_rows: float) -> np.ndarray:
        return np.linalg.lstsq(
            gram + self.alpha * np.eye(len(gram)), target, rcond=1e-12
        )[0]


@dataclass(frozen=True)
class ElasticPenalty:
    """Minimise half the mean squared error plus ``alpha`` times a mix of L1 and L2 penalties.

    ``l1_ratio`` is the weight of the L1 penalty in the mix; 1 gives the lasso.
    """

    alpha: float
    l1_ratio: float = 1.0

    def solve(self, gram: np.ndarray, target: np.ndarray, n_rows: float) -> np.ndarray:
        """Run coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010)."""
        l1 = n_rows * self.alpha * self.l1_ratio
        l2 = n_rows * self.alpha * (1 - self.l1_ratio)
        weights = np.zeros(len(gram))
        for _ in range(MAX_ITERATIONS):
            prev_weights = weights.copy()
            for j, row in enumerate(gram):
                rho = target[j] - row @ weights + row[j] * weights[j]
                weights[j] = (
                    (rho - np.sign(rho) * l1) / (row[j] + l2) if abs(rho) > l1 else 0.0
                )
            if np.abs(weights - prev_weights).max() < _TOLERANCE:
                break
        return weights


@dataclass(frozen=True)
class LinearModel:
    """Coefficients for each configuration: the intercept, then one weight per scaled feature."""

    coefficients: Sequence[Sequence[float]]

    def predict(self, rows: DataFrame) -> DataFrame:
        # Extract each feature once as non-nullable to keep the expressions small enough for codegen.
        inputs = {
            f"_x{i}": F.coalesce(x, F.lit(np.nan))
            for i, x in enumerate(feature_vector_columns())
        }

        def build_prediction(intercept: float, *weights: float) -> Column:
            terms = (
                f"{name} * {sql_double(weight)}"
                for name, weight in zip(inputs, weights)
            )
            return F.expr(" + ".join([sql_double(intercept), *terms]))

        predictions = F.array(
            *(build_prediction(*coefs) for coefs in self.coefficients)
        )
        return (
            rows.withColumns(inputs)
            .withColumn(PREDICTIONS_COL, predictions)
            .drop(VECTOR_COL, *inputs)
        )

    def save(self, folder: str, config: int) -> dict[str, Any]:
        return {"coefficients": self.coefficients[config]}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> LinearModel:
        return cls([state["coefficients"]])


def fit_linear(
    data: TrainingData, grid: Sequence[RidgePenalty | ElasticPenalty]
) -> LinearModel:
    """Fit every penalty in ``grid`` with one pass over the data. The intercept is not penalised."""
    scaled_df = data.side(TRAIN).withColumns(data.scaler.scaled())
    (flat_gram,) = compute_gram_matrix(
        scaled_df, [], [*FEATURE_COLS, LABEL_COL]
    ).first()
    gram = np.reshape(flat_gram, (len(FEATURE_COLS) + 2, -1))
    n_rows = gram[0, 0]
    means = gram[0, 1:] / gram[0, 0]
    centered = gram[1:, 1:] - n_rows * np.outer(means, means)
    solutions = [
        penalty.solve(centered[:-1, :-1], centered[:-1, -1], n_rows) for penalty in grid
    ]
    return LinearModel(
        [[float(means[-1] - means[:-1] @ w), *w.tolist()] for w in solutions]
    )
