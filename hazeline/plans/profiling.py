"""Data profiling jobs: summary statistics, value counts and correlations."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import (
    AQI_AND_MEASURE_COLS,
    LABEL_COL,
    POLLUTANT_COLS,
    STATION_COL,
)
from hazeline.functions.aqi import air_quality_index
from hazeline.functions.numeric import round_for_comparison, finite, flush_to_zero
from hazeline.operators.cleaning import (
    aggregate_and_stack,
    nans_to_nulls,
    numeric_columns,
)
from hazeline.operators.dedup import top_rows
from hazeline.operators.features import raw_features
from hazeline.operators.quantiles import quartiles_column_name, unpack_quartiles
from hazeline.operators.running import SUM, Ordering, with_sliced_running_aggregates
from hazeline.operators.stations import StationOps, apply_to_readings
from hazeline.operators.statistics import (
    STATISTICS,
    approximate_quartiles,
    compute_correlations,
    describe,
    coalesce_for_sketches,
    summary_aggregates,
)
from hazeline.sources.sizes import repartition_if_small
from hazeline.sources.tables import create_local_dataframe
from hazeline.sources.workspace import read_history

TOP_CORRELATIONS = 10
# 2**14 HyperLogLog buckets keep the standard error of a distinct count under 1%.
_DISTINCT_SKETCH_BITS = 14


def _select_aqi_and_measures(history: DataFrame) -> DataFrame:
    observations = nans_to_nulls(repartition_if_small(history))
    return observations.withColumn("aqi", air_quality_index()).select(
        *AQI_AND_MEASURE_COLS
    )


def _value_counts(column: str) -> dict[str, Column]:
    return {
        "n_rows": F.count("*"),
        "n_missing": F.count_if(F.col(column).isNull()),
        "n_infinite": F.count_if(F.col(column).isin(math.inf, -math.inf)),
        "n_finite": F.count(finite(column)),
    }


def profile_observations(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Profile each measure in the raw history: row count, missing values and exact statistics."""
    return network_profile(read_history(spark, data_dir, work_dir))


def network_profile(history: DataFrame) -> DataFrame:
    """Compute the :func:`profile_observations` result for the given observations."""
    return describe(
        _select_aqi_and_measures(history), [], AQI_AND_MEASURE_COLS, _value_counts
    )


def profile_approx(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Profile the raw history in one scan, using approximate quartiles and distinct counts."""

    def build_approx_aggregates(column: str) -> dict[str, Column]:
        value = F.col(column)
        value_hash = F.when(value.isNotNull(), F.xxhash64(value))
        return {
            "n_finite": F.count(value),
            "n_distinct": F.hll_sketch_estimate(
                F.hll_sketch_agg(value_hash, _DISTINCT_SKETCH_BITS)
            ),
            "min_value": F.min(value),
            **unpack_quartiles(approximate_quartiles(column)),
            "max_value": F.max(value),
        }

    finite_exprs = {name: finite(name) for name in AQI_AND_MEASURE_COLS}
    measures = _select_aqi_and_measures(read_history(spark, data_dir, work_dir))
    values = coalesce_for_sketches(measures.withColumns(finite_exprs))
    return aggregate_and_stack(
        values,
        [],
        "measure",
        {m: build_approx_aggregates(m) for m in AQI_AND_MEASURE_COLS},
    )


def describe_stations(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute missing-value counts and exact statistics per station and measure."""

    def build_aggregates(column: str) -> dict[str, Column]:
        counts = _value_counts(column)
        quartiles = unpack_quartiles(F.col(quartiles_column_name(column)))
        return {
            **{name: counts[name] for name in ("n_missing", "n_finite")},
            **summary_aggregates(column),
            **{name: F.any_value(value) for name, value in quartiles.items()},
        }

    def summarize(readings: DataFrame, stations: StationOps) -> DataFrame:
        with_aqi = readings.withColumn("aqi", air_quality_index())
        aggregates = {name: build_aggregates(name) for name in AQI_AND_MEASURE_COLS}
        with_quartiles = stations.with_quartiles(with_aqi, AQI_AND_MEASURE_COLS)
        summary = aggregate_and_stack(
            with_quartiles, [STATION_COL], "measure", aggregates
        )
        return summary.select(
            STATION_COL, "measure", "n_missing", "n_finite", *STATISTICS
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), summarize)


def value_frequencies(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Rank AQI and concentration values by descending frequency to help detect stuck sensors."""
    return rank_value_frequencies(read_history(spark, data_dir, work_dir))


def rank_value_frequencies(history: DataFrame) -> DataFrame:
    """Compute the :func:`value_frequencies` result for the given observations."""
    value = F.col("measure_value")
    n_rows = F.col("n_rows")
    counts = (
        _select_aqi_and_measures(history)
        .unpivot([], ["aqi", *POLLUTANT_COLS], "measure", "measure_value")
        .groupBy("measure", "measure_value")
        .agg(F.count(value).alias("n_rows"))
        .filter(n_rows > 0)
    )
    # atan(value) / 4 preserves order and spans less than 1, so it only breaks ties in the count.
    by_frequency = Ordering(["measure"], [-n_rows, value], F.atan(value) / 4 - n_rows)
    ranked = with_sliced_running_aggregates(
        counts, by_frequency, SUM, {"ahead": F.lit(1)}
    )
    return ranked.select(
        "measure", value, n_rows, (F.col("ahead") + 1).alias("frequency_rank")
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute the network-wide correlation matrix of the uncapped features, for a heat map."""
    return compute_feature_correlations(read_history(spark, data_dir, work_dir))


def compute_feature_correlations(history: DataFrame) -> DataFrame:
    """Compute the :func:`correlation_matrix` result for the given observations."""
    features = apply_to_readings(history, raw_features)
    feature_cols = sorted(numeric_columns(features, exclude=[STATION_COL]))
    upper_triangle = compute_correlations(
        features, [], list(combinations_with_replacement(feature_cols, 2))
    )
    all_pairs = create_local_dataframe(
        history.sparkSession,
        (
            {"a": a, "b": b, "feature_a": min(a, b), "feature_b": max(a, b)}
            for a, b in product(feature_cols, repeat=2)
        ),
        "a string, b string, feature_a string, feature_b string",
    )
    return all_pairs.join(upper_triangle, ["feature_a", "feature_b"], "left").select(
        F.col("a").alias("feature_a"),
        F.col("b").alias("feature_b"),
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        "correlation",
    )


def top_aqi_correlations(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return the ten columns most positively correlated with AQI for each station."""

    def rank_correlations(readings: DataFrame, stations: StationOps) -> DataFrame:
        features = raw_features(readings, stations)
        pairs = [
            (LABEL_COL, name)
            for name in numeric_columns(features, exclude=[STATION_COL])
        ]
        correlations = compute_correlations(features, [STATION_COL], pairs).filter(
            "correlation IS NOT NULL"
        )
        order_by = [round_for_comparison("correlation").desc(), "feature_b"]
        return top_rows(correlations, [STATION_COL], order_by, TOP_CORRELATIONS).select(
            STATION_COL,
            "place",
            F.col("feature_b").alias("feature"),
            "n_pairs",
            flush_to_zero("correlation").alias("correlation"),
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), rank_correlations)
