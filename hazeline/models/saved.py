"""Save and load a model with its scaler and feature order to prevent training-serving skew."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS
from hazeline.models.base import PREDICTIONS_COL, Model
from hazeline.models.data import Scaler, TrainingData
from hazeline.models.families import FAMILIES_BY_NAME, ModelFamily
from hazeline.sources.folders import read_json, write_json
from hazeline.sources.versioned import VersionedFolder

_MANIFEST_FILE = "model.json"


def save_model(
    folder: VersionedFolder,
    family: ModelFamily,
    config: str,
    model: Model,
    data: TrainingData,
) -> None:
    """Save one configuration of a fitted model family, replacing the folder's previous model."""
    with folder.commit(full=True) as path:
        manifest = {
            "family": family.name,
            "config": config,
            "parameters": asdict(family.grid[config]),
            "train_rows": data.train_rows,
            "store_commit": data.store_commit,
            "scaler": asdict(data.scaler),
            "state": model.save(path, list(family.grid).index(config)),
        }
        write_json(folder.spark, f"{path}/{_MANIFEST_FILE}", manifest)


@dataclass(frozen=True)
class SavedModel:
    """A model loaded from a versioned folder. ``version`` increments with each save."""

    family: str
    config: str
    version: int
    train_rows: int
    store_commit: int
    scaler: Scaler
    model: Model

    @classmethod
    def load(cls, folder: VersionedFolder) -> SavedModel:
        commits = folder.commits()
        if not commits:
            raise FileNotFoundError(f"no model is saved in {folder.path}")
        version, _, path = commits[-1]
        manifest = read_json(folder.spark, f"{path}/{_MANIFEST_FILE}")
        model = FAMILIES_BY_NAME[manifest["family"]].model_class.load(
            folder.spark, path, manifest["state"]
        )
        training_metadata = (
            manifest["train_rows"],
            manifest["store_commit"],
            Scaler(**manifest["scaler"]),
        )
        return cls(
            manifest["family"], manifest["config"], version, *training_metadata, model
        )

    def predict(self, features_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Apply the training scaler and return the key columns, ``keep_cols`` and ``prediction``."""
        predictions_df = self.model.predict(
            features_df.select(*KEY_COLS, *keep_cols, self.scaler.vector())
        )
        return predictions_df.select(
            *KEY_COLS, *keep_cols, F.col(PREDICTIONS_COL)[0].alias("prediction")
        )
