"""Grid search: fit and score a model family's configurations on one split and select the best."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.columns import LABEL_COL
from hazeline.models.base import PREDICTIONS_COL, Model
from hazeline.models.data import TrainingData
from hazeline.models.families import ModelFamily
from hazeline.models.saved import SavedModel, save_model
from hazeline.operators.scoring import SCORE_COLUMNS, score_predictions
from hazeline.sources.folders import materialize, short_lived_tables
from hazeline.sources.tables import create_local_dataframe
from hazeline.sources.versioned import VersionedFolder

_COMPARISON_SCHEMA = (
    "family string, config string, parameters map<string, string>, "
    + "".join(
        f"{name} {'bigint' if name.endswith('rows') else 'double'}, "
        for name in SCORE_COLUMNS
    )
    + "is_best boolean"
)


def get_ranking_score(scores: Mapping[str, Any]) -> float:
    """Return the combined score as a sort key, ranking unscored configurations last."""
    return math.inf if scores["combined_score"] is None else scores["combined_score"]


@dataclass(frozen=True)
class Trial:
    """A fitted model family, its predictions for all rows, and the scores of each configuration."""

    family: ModelFamily
    data: TrainingData
    model: Model
    predictions: DataFrame
    scores: Mapping[str, Mapping[str, Any]]

    @classmethod
    def run(
        cls, family: ModelFamily, data: TrainingData, *, keep_predictions: bool = False
    ) -> Trial:
        """Fit on the training set and score all rows.

        Set ``keep_predictions`` to materialise the predictions if they will be reused.
        """
        model = family.fit_all(data)
        predictions = model.predict(data.rows)
        if keep_predictions:
            predictions = materialize(predictions)
        # posexplode_outer prevents Spark from recomputing the predictions to check the array size.
        exploded_df = predictions.select(
            "*", F.posexplode_outer(PREDICTIONS_COL).alias("config", "predicted")
        )
        score_rows = sorted(
            score_predictions(exploded_df, ["config"], LABEL_COL, "predicted").collect()
        )
        scores = {
            name: {s: row[s] for s in SCORE_COLUMNS}
            for name, row in zip(family.grid, score_rows)
        }
        return cls(family, data, model, predictions, scores)

    @property
    def best(self) -> str:
        """The configuration with the lowest combined score, with ties broken by grid order."""
        return min(
            self.scores, key=lambda config: get_ranking_score(self.scores[config])
        )

    def save_best(self, folder: VersionedFolder) -> None:
        save_model(folder, self.family, self.best, self.model, self.data)


def build_comparison_table(trials: Sequence[Trial]) -> DataFrame:
    """Return one row per configuration with its parameters, scores and best-in-family flag."""
    rows = (
        {
            "family": trial.family.name,
            "config": config,
            "parameters": [
                (name, str(value)) for name, value in asdict(settings).items()
            ],
            **trial.scores[config],
            "is_best": config == trial.best,
        }
        for trial in trials
        for config, settings in trial.family.grid.items()
    )
    return create_local_dataframe(
        trials[0].predictions.sparkSession, rows, _COMPARISON_SCHEMA
    )


@short_lived_tables()
def train_and_save(
    folder: VersionedFolder, family: ModelFamily, data: TrainingData
) -> None:
    """Train the family and save its best model. Skip scoring if there is only one configuration."""
    if len(family.grid) > 1:
        Trial.run(family, data).save_best(folder)
    else:
        save_model(folder, family, next(iter(family.grid)), family.fit_all(data), data)


def load_or_train(
    folder: VersionedFolder, family: ModelFamily, data: Callable[[], TrainingData]
) -> SavedModel:
    """Load the model in ``folder``. If none exists, train ``family`` and save its best model first."""
    if not folder.exists():
        train_and_save(folder, family, data())
    return SavedModel.load(folder)
