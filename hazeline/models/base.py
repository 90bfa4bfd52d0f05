"""The fitted model interface and conversion helpers between Arrow batches and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from hazeline.columns import FEATURE_COLS
from hazeline.models.data import VECTOR_COL

# The column that holds one prediction per configuration, in the order in which they were fitted.
PREDICTIONS_COL = "predictions"
DOUBLE_ARRAY_TYPE = ArrayType(DoubleType())


class Model(Protocol):
    """Multiple configurations of a model family, fitted together to share passes over the data."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace the feature array with predictions. Rows must be unique by station and time."""

    def save(self, folder: str, config: int) -> dict[str, Any]:
        """Write one configuration's tables, if any, and return its other state as plain values."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Model:
        """Load a model containing the single saved configuration."""


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int = len(FEATURE_COLS)
) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def extend_schema(df: DataFrame, name: str, data_type: DataType) -> StructType:
    """Return the schema of ``df``, made nullable, with one column appended."""
    return StructType([*df.schema.toNullable(), StructField(name, data_type)])


def predict_in_batches(
    df: DataFrame, predict_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply a fixed-size model one Arrow batch at a time, without a shuffle."""

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = from_matrix(predict_fn(to_matrix(batch[VECTOR_COL])))
            yield batch.drop_columns(VECTOR_COL).append_column(
                PREDICTIONS_COL, predictions
            )

    return df.mapInArrow(
        predict_partition,
        extend_schema(df.drop(VECTOR_COL), PREDICTIONS_COL, DOUBLE_ARRAY_TYPE),
    )
