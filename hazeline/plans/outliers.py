"""Outlier jobs: count outliers, cap them, and report the effect of capping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import (
    AQI_AND_MEASURE_COLS,
    KEY_COLS,
    POLLUTANT_COLS,
    STATION_COL,
    WEATHER_COLS,
)
from hazeline.functions.aqi import air_quality_index
from hazeline.functions.numeric import clip, finite
from hazeline.operators.capping import (
    CAPPED_COLUMNS,
    IQR_CAPPED_COLUMNS,
    audit_capping,
    cap_values,
    clip_concentrations,
    is_outlier,
    lower_limit,
    upper_limit,
    with_iqr_limits,
    with_limits,
)
from hazeline.operators.cleaning import aggregate_and_stack, stack
from hazeline.operators.quantiles import (
    compute_iqr_bounds,
    quartiles_column_name,
    unpack_quartiles,
)
from hazeline.operators.stations import (
    StationOps,
    apply_to_readings,
    deduplicate_observations,
)
from hazeline.operators.statistics import approximate_quartiles, coalesce_for_sketches
from hazeline.sources.folders import materialize
from hazeline.sources.workspace import read_history


def iqr_outlier_counts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute the IQR bounds and the number of values outside them, per station and measure."""

    def build_outlier_aggs(column: str) -> dict[str, Column]:
        return {
            "n_values": F.count(column),
            "lower_fence": F.max(lower_limit(column)),
            "upper_fence": F.max(upper_limit(column)),
            "n_outliers": F.count_if(is_outlier(column)),
        }

    def count_outliers(readings: DataFrame, station_ops: StationOps) -> DataFrame:
        aqi_df = readings.withColumn("aqi", air_quality_index())
        with_bounds_df = with_iqr_limits(aqi_df, station_ops, AQI_AND_MEASURE_COLS)
        aggs_by_measure = {
            name: build_outlier_aggs(name) for name in AQI_AND_MEASURE_COLS
        }
        return aggregate_and_stack(
            with_bounds_df, [STATION_COL], "measure", aggs_by_measure
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), count_outliers)


def cap_outliers(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return every reading with outliers capped, and its AQI before and after capping."""

    def cap_readings(readings: DataFrame, station_ops: StationOps) -> DataFrame:
        n_capped = sum(
            F.when(is_outlier(name), 1).otherwise(0) for name in CAPPED_COLUMNS
        )
        return (
            with_limits(readings, station_ops)
            .withColumns({"aqi_before": air_quality_index(), "n_capped": n_capped})
            .withColumns(cap_values())
            .withColumn("aqi", air_quality_index())
            .select(
                *KEY_COLS,
                *POLLUTANT_COLS,
                *WEATHER_COLS,
                "aqi_before",
                "aqi",
                "n_capped",
            )
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), cap_readings)


def capping_summary(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Report each station's capping limits, with min and max values before and after capping."""
    return apply_to_readings(read_history(spark, data_dir, work_dir), audit_capping)


def boxplot_before_after(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per station and measure, pre- and post-capping."""
    # Humidity is not capped, so its before and after statistics use the same column.
    after_cols = {
        name: name if name == "humidity" else f"{name}_after"
        for name in AQI_AND_MEASURE_COLS
    }

    def build_boxplot_aggs(stage: str, measure: str, column: str) -> dict[str, Column]:
        value = finite(column)
        inlier = F.when(~is_outlier(column), value)
        quartiles = unpack_quartiles(F.col(quartiles_column_name(column)))
        return {
            "stage": F.lit(stage),
            "measure": F.lit(measure),
            "n_values": F.count(value),
            "whisker_low": F.min(inlier),
            **{name: F.max(quartile) for name, quartile in quartiles.items()},
            "whisker_high": F.max(inlier),
            "n_fliers": F.count(value) - F.count(inlier),
        }

    def compute_boxplot_stats(
        readings: DataFrame, station_ops: StationOps
    ) -> DataFrame:
        aqi_df = readings.withColumn("aqi", air_quality_index())
        capped_df = (
            with_iqr_limits(aqi_df, station_ops, AQI_AND_MEASURE_COLS)
            .withColumns(
                {
                    after_cols[n]: clip(n, lower_limit(n), upper_limit(n))
                    for n in IQR_CAPPED_COLUMNS
                }
            )
            .withColumns(
                {after_cols[n]: expr for n, expr in clip_concentrations().items()}
            )
            .withColumn(
                after_cols["aqi"],
                air_quality_index(after_cols["pm2_5"], after_cols["pm10"]),
            )
        )
        with_bounds_df = with_iqr_limits(
            capped_df,
            station_ops,
            [after_cols[name] for name in ("aqi", *CAPPED_COLUMNS)],
        )
        aggs = [
            build_boxplot_aggs("before", name, name) for name in AQI_AND_MEASURE_COLS
        ]
        aggs += [
            build_boxplot_aggs("after", name, column)
            for name, column in after_cols.items()
        ]
        return aggregate_and_stack(
            with_bounds_df, [STATION_COL], "box", dict(enumerate(aggs))
        ).drop("box")

    return apply_to_readings(
        read_history(spark, data_dir, work_dir), compute_boxplot_stats
    )


def cap_outliers_approx(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Cap temperature and wind speed to IQR bounds from approximate quartiles over all stations."""
    readings = deduplicate_observations(read_history(spark, data_dir, work_dir))
    readings = materialize(readings.select(*KEY_COLS, *IQR_CAPPED_COLUMNS))
    quartiles_row = (
        coalesce_for_sketches(readings)
        .agg(*map(approximate_quartiles, IQR_CAPPED_COLUMNS))
        .first()
    )

    def build_capping_cols(
        column: str, quartiles: list[float] | None
    ) -> dict[str, Column]:
        q1, _, q3 = unpack_quartiles(F.lit(quartiles).cast("array<double>")).values()
        capped_value = clip(column, *compute_iqr_bounds(q1, q3))
        return {
            "raw_value": F.col(column),
            "q1": q1,
            "q3": q3,
            "capped_value": capped_value,
        }

    cols_by_measure = {
        name: build_capping_cols(name, quartiles)
        for name, quartiles in zip(IQR_CAPPED_COLUMNS, quartiles_row)
    }
    return stack(readings, KEY_COLS, "measure", cols_by_measure)
