"""Training data: split feature rows, standardised using statistics from the training split only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.columns import FEATURE_COLS, KEY_COLS, LABEL_COL
from hazeline.functions.numeric import sql_double
from hazeline.operators.scoring import TRAIN

# The column that holds a row's scaled features as an array.
VECTOR_COL = "features"


def feature_vector_columns() -> list[Column]:
    """Return one column per element of the feature array."""
    return [F.expr(f"{VECTOR_COL}[{index}]") for index in range(len(FEATURE_COLS))]


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's name, mean and standard deviation, in model order."""

    names: Sequence[str]
    means: Sequence[float | None]
    deviations: Sequence[float | None]

    def scaled(self) -> dict[str, Column]:
        return {
            name: F.expr(f"({name} - {sql_double(mean)}) / {sql_double(stddev)}")
            for name, mean, stddev in zip(self.names, self.means, self.deviations)
        }

    def vector(self) -> Column:
        return F.array(*self.scaled().values()).alias(VECTOR_COL)


@dataclass(frozen=True)
class TrainingData:
    """A data split and scaler shared by all models so that their scores are comparable.

    ``store_commit`` is the latest observation store commit included in the table.
    """

    table: DataFrame
    scaler: Scaler
    train_rows: int
    label_mean: float
    label_std: float
    label_range: tuple[float, float]
    store_commit: int

    @classmethod
    def of(cls, table: DataFrame, store_commit: int = 0) -> TrainingData:
        """Compute statistics on the training split of ``table``, which should be cheap to rescan."""

        def safe_stddev(name: str) -> Column:
            return F.expr(f"if(min({name}) = max({name}), 1, stddev_pop({name}))")

        means, stddevs, *train_stats, label_min, label_max = (
            table.filter(F.col("data_split") == TRAIN)
            .agg(
                F.array(*map(F.avg, FEATURE_COLS)),
                F.array(*map(safe_stddev, FEATURE_COLS)),
                F.count("*"),
                F.avg(LABEL_COL),
                safe_stddev(LABEL_COL),
                F.min(LABEL_COL),
                F.max(LABEL_COL),
            )
            .first()
        )
        scaler = Scaler(FEATURE_COLS, means, stddevs)
        return cls(table, scaler, *train_stats, (label_min, label_max), store_commit)

    def side(self, split: str) -> DataFrame:
        """Return the unscaled rows of the given split."""
        return self.table.filter(F.col("data_split") == split)

    @property
    def rows(self) -> DataFrame:
        """Key, split, label and scaled feature array of every row."""
        return self.table.select(
            *KEY_COLS, "data_split", LABEL_COL, self.scaler.vector()
        )

    @property
    def train(self) -> DataFrame:
        """Key, label and scaled feature array of the training rows."""
        return self.side(TRAIN).select(*KEY_COLS, LABEL_COL, self.scaler.vector())
