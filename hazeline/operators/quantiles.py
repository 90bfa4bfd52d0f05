"""Exact quartiles and IQR outlier bounds for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numeric import finite
from hazeline.operators.running import SUM, Ordering, with_sliced_running_aggregates
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Outlier bounds lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def quartiles_column_name(column: str) -> str:
    """Return the name of the array column that holds the three quartiles of ``column``."""
    return f"{column}_quartiles"


def unpack_quartiles(quartiles: Column) -> dict[str, Column]:
    """Unpack a quartiles array into ``q1``, ``median`` and ``q3``."""
    return {name: quartiles[index] for index, name in enumerate(QUARTILES)}


def compute_iqr_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper bounds beyond which a value is an outlier."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def exact_quartiles(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute linearly interpolated quartiles of each column's finite values per group.

    Values are pre-aggregated into counts before the shuffle and then ranked in slices, so no task
    has to hold a whole group. Output columns are named by :func:`quartiles_column_name` and are
    null where the input column has no finite values. Groups with none in any column are omitted.
    """
    return quartiles_from_counts(count_values(df, keys, columns), keys, columns)


def count_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``_count`` of each finite value ``_x`` per group and column index ``_column``."""
    values = df.select(
        *keys, F.posexplode(F.array(*map(finite, columns))).alias("_column", "_x")
    )
    grouped = values.filter("_x IS NOT NULL").groupBy(*keys, "_column", "_x")
    return grouped.agg(F.count("*").alias("_count"))


def _interpolate(low: Column, high: Column, weight: Column) -> Column:
    return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def quartiles_from_sorted(values: Column) -> Column:
    """Return the linearly interpolated quartiles of an ascending array, or null if it is empty."""

    def quantile(probability: float) -> Column:
        rank = (F.size(values) - 1) * probability
        low, high = (
            F.get(values, round_fn(rank).cast("int")) for round_fn in (F.floor, F.ceil)
        )
        return _interpolate(low, high, rank % 1)

    return F.when(F.size(values) > 0, F.array(*map(quantile, QUARTILES.values())))


def quartiles_from_counts(
    counts: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`exact_quartiles` from the output of :func:`count_values`."""
    group_keys = [*keys, "_column"]
    value = F.col("_x")
    count = F.col("_count")
    start_rank = F.col("_below")
    max_rank = F.col("_last")

    ranked = with_sliced_running_aggregates(
        counts, Ordering(group_keys, [value], value), SUM, {"_below": count}
    )
    max_ranks = materialize(
        ranked.groupBy(*group_keys).agg((F.sum(count) - 1).alias("_last"))
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when((start_rank <= rank) & (rank < start_rank + count), value))

    def quantile(probability: float) -> Column:
        low = value_at(F.floor(max_rank * probability))
        high = value_at(F.ceil(max_rank * probability))
        return _interpolate(low, high, F.max(max_rank) * probability % 1)

    quartiles = (
        ranked.join(broadcast_if_small(max_ranks), group_keys)
        .groupBy(*group_keys)
        .agg(F.array(*map(quantile, QUARTILES.values())).alias("_quartiles"))
    )
    return quartiles.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_column") == index, F.col("_quartiles"))).alias(
                quartiles_column_name(name)
            )
            for index, name in enumerate(columns)
        )
    )
