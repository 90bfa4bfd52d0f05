"""Model families and their hyperparameter grids for model selection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from hazeline.models.base import Model
from hazeline.models.boosting import BoostedTrees, BoostingSettings
from hazeline.models.data import TrainingData
from hazeline.models.forests import Forests, ForestSettings, StationForests
from hazeline.models.linear import ElasticPenalty, LinearModel, RidgePenalty, fit_linear
from hazeline.models.neighbors import NearestNeighbors, NeighborSettings
from hazeline.models.neural import NetworkSettings, NeuralNetworks
from hazeline.models.svr import KernelSvr, SvrSettings, fit_linear_svr

# Maximum tree depth used to represent no limit.
UNLIMITED_DEPTH = 30


@dataclass(frozen=True)
class ModelFamily:
    """A fit function, its model class, and a hyperparameter grid keyed by configuration name."""

    name: str
    fit: Callable[[TrainingData, Sequence[Any]], Model]
    model_class: type[Model]
    grid: Mapping[str, Any]

    def fit_all(self, data: TrainingData) -> Model:
        """Fit every configuration on the training rows."""
        if not data.train_rows:
            raise ValueError("there are no train rows to fit a model on")
        return self.fit(data, list(self.grid.values()))

    def only(self, config_name: str) -> ModelFamily:
        """Return a copy of this family restricted to one configuration."""
        return replace(self, grid={config_name: self.grid[config_name]})


LINEAR = ModelFamily(
    "linear", fit_linear, LinearModel, {"LR_1": RidgePenalty(alpha=0.0)}
)
RIDGE = ModelFamily(
    "ridge",
    fit_linear,
    LinearModel,
    {
        "Ridge_1": RidgePenalty(alpha=0.1),
        "Ridge_2": RidgePenalty(alpha=1.0),
        "Ridge_3": RidgePenalty(alpha=10.0),
        "Ridge_4": RidgePenalty(alpha=50.0),
    },
)
LASSO = ModelFamily(
    "lasso",
    fit_linear,
    LinearModel,
    {
        "Lasso_1": ElasticPenalty(alpha=0.001),
        "Lasso_2": ElasticPenalty(alpha=0.01),
        "Lasso_3": ElasticPenalty(alpha=0.1),
        "Lasso_4": ElasticPenalty(alpha=1.0),
    },
)
ELASTIC_NET = ModelFamily(
    "elastic_net",
    fit_linear,
    LinearModel,
    {
        "ENet_1": ElasticPenalty(alpha=0.01, l1_ratio=0.2),
        "ENet_2": ElasticPenalty(alpha=0.1, l1_ratio=0.5),
        "ENet_3": ElasticPenalty(alpha=1.0, l1_ratio=0.7),
        "ENet_4": ElasticPenalty(alpha=10.0, l1_ratio=0.9),
    },
)
RANDOM_FOREST = ModelFamily(
    "random_forest",
    Forests.fit,
    Forests,
    {
        "RF_1": ForestSettings(trees=100, max_depth=10, min_split=2),
        "RF_2": ForestSettings(trees=200, max_depth=15, min_split=5),
        "RF_3": ForestSettings(trees=300, max_depth=20, min_split=3),
        "RF_4": ForestSettings(trees=150, max_depth=UNLIMITED_DEPTH, min_split=4),
    },
)
EXTRA_TREES = ModelFamily(
    "extra_trees",
    partial(Forests.fit, random_cuts=True),
    Forests,
    {
        "ET_1": ForestSettings(trees=100, max_depth=10),
        "ET_2": ForestSettings(trees=200, max_depth=15),
        "ET_3": ForestSettings(trees=300, max_depth=UNLIMITED_DEPTH),
        "ET_4": ForestSettings(trees=150, max_depth=20),
    },
)
BOOSTED_TREES = ModelFamily(
    "boosted_trees",
    BoostedTrees.fit,
    BoostedTrees,
    {
        "GBT_1": BoostingSettings(trees=100, learning_rate=0.1, max_depth=5),
        "GBT_2": BoostingSettings(trees=200, learning_rate=0.05, max_depth=7),
        "GBT_3": BoostingSettings(trees=300, learning_rate=0.1, max_depth=10),
        "GBT_4": BoostingSettings(trees=150, learning_rate=0.05, max_depth=8),
    },
)
KNN = ModelFamily(
    "knn",
    NearestNeighbors.fit,
    NearestNeighbors,
    {
        "KNN_1": NeighborSettings(k=3),
        "KNN_2": NeighborSettings(k=5),
        "KNN_3": NeighborSettings(k=7),
        "KNN_4": NeighborSettings(k=9),
    },
)
LINEAR_SVR = ModelFamily(
    "svr",
    fit_linear_svr,
    LinearModel,
    {"SVR_1": SvrSettings("linear", c=1.0, epsilon=0.1)},
)
KERNEL_SVR = ModelFamily(
    "kernel_svr",
    KernelSvr.fit,
    KernelSvr,
    {
        "SVR_2": SvrSettings("radial", c=10.0, epsilon=0.2),
        "SVR_3": SvrSettings("cubic", c=1.0, epsilon=0.1),
        "SVR_4": SvrSettings("sigmoid", c=5.0, epsilon=0.2),
    },
)
NEURAL = ModelFamily(
    "neural",
    NeuralNetworks.fit,
    NeuralNetworks,
    {
        "ANN_1": NetworkSettings((64, 32), "relu", alpha=0.001),
        "ANN_2": NetworkSettings((128, 64, 32), "relu", alpha=0.0001),
        "ANN_3": NetworkSettings((64, 64, 64), "tanh", alpha=0.0005),
    },
)
SMALL_FOREST = RANDOM_FOREST.only("RF_1")
STATION_FORESTS = ModelFamily(
    "station_forests", StationForests.fit, StationForests, SMALL_FOREST.grid
)

# Candidate families for the forecast model, in tie-breaking order.
CANDIDATE_FAMILIES = (
    LINEAR,
    RIDGE,
    LASSO,
    ELASTIC_NET,
    RANDOM_FOREST,
    EXTRA_TREES,
    BOOSTED_TREES,
    KNN,
    LINEAR_SVR,
    NEURAL,
)
FAMILIES_BY_NAME = {
    family.name: family for family in (*CANDIDATE_FAMILIES, KERNEL_SVR, STATION_FORESTS)
}
