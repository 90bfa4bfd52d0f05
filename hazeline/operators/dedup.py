"""Deduplication and top-N selection by key. All operations reduce rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, STATION_COL


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    # Aggregate each column instead of a single struct: fixed-width buffers allow hash aggregation.
    aggregates = [
        agg_func(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key. Tied rows must be exact duplicates."""
    return _deduplicate(df, keys, order_col, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the highest ``order_col`` per key. Tied rows must be exact duplicates."""
    return _deduplicate(df, keys, order_col, F.max_by)


def top_rows(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in the column ``place``.

    Spark applies the limit within each input partition first, so a skewed key shuffles only
    ``count`` rows per partition to the task that ranks it.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(place, F.row_number().over(window)).filter(
        F.col(place) <= count
    )


def filter_new_keys(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return rows whose station and timestamp are not in ``existing_df``. Null timestamps match."""
    existing_df = existing_df.select(
        F.col(STATION_COL).alias("known_id"), F.col("ts").alias("known_ts")
    )
    join_cond = (F.col(STATION_COL) == F.col("known_id")) & F.expr("ts <=> known_ts")
    # When df is small, the semi-join broadcasts it and avoids shuffling the existing keys.
    return df.join(
        existing_df.join(df.select(*KEY_COLS), join_cond, "left_semi"),
        join_cond,
        "left_anti",
    )
