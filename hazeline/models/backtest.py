"""A time-ordered backtest with one ridge model per station.

The random split overstates accuracy because of target leakage: a row's concentrations determine
its AQI. Here the label is the next reading's AQI and the test rows follow the training rows. Both
the fit and the errors can be derived from Gram matrices, so each station is aggregated to one row
before any Python code runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.columns import FEATURE_COLS, LABEL_COL, STATION_COL
from hazeline.functions.numeric import flush_to_zero
from hazeline.models.base import to_matrix
from hazeline.operators.stations import StationOps
from hazeline.operators.statistics import compute_gram_matrix

# The most recent 1/N of each station's labelled rows is held out for testing.
TEST_SPLIT_DIVISOR = 5
RIDGE_ALPHA = 1.0

_REGRESSION_COLS = (*FEATURE_COLS, "next_aqi")
_RESULT_SCHEMA = (
    "station_id bigint, test_from timestamp_ntz, persistence_mse double, "
    "train_rows bigint, train_mse double, test_rows bigint, test_mse double"
)


def ridge_backtest(features: DataFrame, stations: StationOps) -> DataFrame:
    """Return ridge and persistence baseline RMSE per station with at least two labelled rows."""
    labelled = stations.with_next(
        stations.with_number(features, "seq_no"), LABEL_COL, "next_aqi"
    )
    labelled = stations.with_totals(
        labelled.filter("next_aqi IS NOT NULL"), {"n": F.count("*")}
    )
    is_holdout = F.col("seq_no") > F.col("n") - F.ceil(F.col("n") / TEST_SPLIT_DIVISOR)
    split_df = labelled.filter("n > 1").withColumn("is_test", is_holdout)

    is_test = F.col("is_test")
    aqi_delta = F.col("next_aqi") - F.col(LABEL_COL)
    test_stats = {
        "test_from": F.min(F.when(is_test, F.col("ts"))),
        "persistence_mse": F.avg(F.when(is_test, aqi_delta * aqi_delta)),
    }
    # Subtract the training minimum to keep the sums small, and exactly 0 for a constant column.
    train_mins = {
        f"min_{name}": F.expr(f"min(if(is_test, NULL, {name}))")
        for name in _REGRESSION_COLS
    }
    shifted = stations.with_totals(split_df, {**test_stats, **train_mins}).withColumns(
        {name: F.expr(f"double({name}) - min_{name}") for name in _REGRESSION_COLS}
    )
    gram_df = (
        compute_gram_matrix(
            shifted, [STATION_COL, *test_stats, "is_test"], _REGRESSION_COLS
        )
        .groupBy(STATION_COL, *test_stats)
        .agg(
            F.min_by("products", "is_test").alias("train"),
            F.max_by("products", "is_test").alias("test"),
        )
    )
    rmse_cols = (
        flush_to_zero(F.sqrt(f"{name}_mse")).alias(f"{name}_rmse")
        for name in ("train", "test", "persistence")
    )
    scored = gram_df.mapInArrow(_fit_and_score, _RESULT_SCHEMA)
    return scored.select(
        STATION_COL, "train_rows", "test_rows", "test_from", *rmse_cols
    )


def _fit_error_vectors(train_gram: np.ndarray) -> np.ndarray:
    """Fit ridge per station; the result dotted with (1, features, label) gives a row's error."""
    n = train_gram[:, :1, :1]
    sums = train_gram[:, 1:, :1]
    scatter = train_gram[:, 1:, 1:] - sums * sums.mT / n
    variance = np.diagonal(scatter / n, axis1=1, axis2=2)[:, :-1, None]
    scale = np.sqrt(np.where(variance > 0, variance, 1.0))
    gram = scatter[:, :-1, :-1] / scale / scale.mT + RIDGE_ALPHA * np.eye(
        len(FEATURE_COLS)
    )
    coefs = np.linalg.solve(gram, scatter[:, :-1, -1:] / scale) / scale
    error_coefs = np.concatenate([coefs, -np.ones_like(n)], axis=1)
    return np.concatenate([-error_coefs.mT @ sums / n, error_coefs], axis=1)


def _fit_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the Gram matrices in each batch of stations with row counts and MSEs."""
    width = len(_REGRESSION_COLS) + 1
    for batch in batches:
        grams = {
            split: to_matrix(batch[split], width * width).reshape(-1, width, width)
            for split in ("train", "test")
        }
        error_coefs = _fit_error_vectors(grams["train"])
        result = batch.drop_columns(list(grams))
        for split, gram in grams.items():
            n_rows = gram[:, 0, 0]
            mse = np.maximum((error_coefs.mT @ gram @ error_coefs).ravel() / n_rows, 0)
            result = result.append_column(f"{split}_rows", pa.array(n_rows, pa.int64()))
            result = result.append_column(f"{split}_mse", pa.array(mse))
        yield result
