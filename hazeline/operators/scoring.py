"""Train/test splits and evaluation metrics for comparing models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.columns import STATION_COL
from hazeline.functions.clock import MICROS_PER_SECOND, timestamp_ntz_lit, period_number
from hazeline.functions.numeric import finite, is_constant
from hazeline.operators.cleaning import alias_columns

TRAIN, TEST = "train", "test"
SEED = 42
# Weight of the train/test RMSE gap relative to the test RMSE in the combined score.
GAP_WEIGHT = 1.0

SCORE_COLUMNS = (
    "train_rows",
    "test_rows",
    "train_rmse",
    "test_rmse",
    "train_r2",
    "test_r2",
    "rmse_gap",
    "r2_gap",
    "combined_score",
)


def split_by_hash(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``data_split``: ``test`` for about 20% of the rows and ``train`` for the rest.

    The split is based on a hash of the seed and the row's key, so assignments are stable when the
    table is repartitioned, reordered or appended to.
    """
    key = F.concat_ws(
        "-", F.lit(seed), STATION_COL, period_number("ts", MICROS_PER_SECOND)
    )
    key_hash = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return _split(df, key_hash % 10 < 2)


def split_by_time(df: DataFrame, test_from: datetime) -> DataFrame:
    """Add ``data_split``: ``test`` at or after ``test_from``, to prevent temporal leakage."""
    return _split(df, F.col("ts") >= timestamp_ntz_lit(test_from))


def _split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("data_split", F.when(is_test, TEST).otherwise(TRAIN))


def score_predictions(
    df: DataFrame, keys: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Compute :data:`SCORE_COLUMNS` per group in one pass, using finite label/prediction pairs.

    The combined score is the test RMSE plus the train/test RMSE gap, which penalizes overfitting;
    lower is better. R-squared requires at least two rows. For a constant label it is 1 if every
    prediction is exact and 0 otherwise.
    """
    is_valid = finite(label_col).isNotNull() & finite(prediction_col).isNotNull()
    inputs, aggregates = {}, {}
    for split in (TRAIN, TEST):
        is_included = is_valid & (F.col("data_split") == split)
        inputs[f"{split}_label"] = F.when(is_included, F.col(label_col))
        inputs[f"{split}_error"] = F.when(
            is_included, F.abs(F.col(prediction_col) - F.col(label_col))
        )
        label = F.col(f"{split}_label")
        error = F.col(f"{split}_error")
        mse = F.avg(error * error)
        r2 = F.when(is_constant(label), (F.max(error) == 0).cast("double")).otherwise(
            1 - F.try_divide(mse, F.var_pop(label))
        )
        aggregates[f"{split}_rows"] = F.count(label)
        aggregates[f"{split}_rmse"] = F.sqrt(mse)
        aggregates[f"{split}_r2"] = F.when(F.count(label) > 1, r2)
    return (
        df.select(*keys, *alias_columns(inputs))
        .groupBy(*keys)
        .agg(*alias_columns(aggregates))
        .withColumn("rmse_gap", F.abs(F.col("train_rmse") - F.col("test_rmse")))
        .withColumn("r2_gap", F.abs(F.col("train_r2") - F.col("test_r2")))
        .withColumn(
            "combined_score", F.col("test_rmse") + GAP_WEIGHT * F.col("rmse_gap")
        )
        .select(*keys, *SCORE_COLUMNS)
    )
