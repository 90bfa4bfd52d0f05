"""Air quality index (AQI) jobs: calculation, sub-indices, fallback audit and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, POLLUTANT_COLS, STATION_COL
from hazeline.functions.aqi import (
    FALLBACK_AQI,
    Band,
    air_quality_index,
    lookup_band_value,
    health_band,
    sub_index,
    truncate_concentrations,
)
from hazeline.functions.clock import calendar_features
from hazeline.functions.numeric import round_for_comparison
from hazeline.operators.cleaning import aggregate_and_stack, nans_to_nulls, stack
from hazeline.operators.stations import (
    StationOps,
    apply_to_readings,
    deduplicate_observations,
)
from hazeline.sources.lookups import load_scale
from hazeline.sources.tables import read_table
from hazeline.sources.workspace import read_history

_SCALE_POSITIONS = ("missing", "in_band", "below", "above", "between")


def epa_index(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute each observation's AQI (0 to 500) from its PM2.5 and PM10 concentrations."""
    observations = read_history(spark, data_dir, work_dir)
    return observations.select("obs_id", *KEY_COLS, air_quality_index().alias("aqi"))


def epa_index_truncated(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compare AQI from raw and truncated concentrations; the latter never fall between bands."""
    avoids_fallback = (F.col("aqi") == FALLBACK_AQI) & (
        F.col("aqi_truncated") < FALLBACK_AQI
    )
    return (
        read_history(spark, data_dir, work_dir)
        .withColumn("aqi", air_quality_index())
        .withColumns(truncate_concentrations())
        .withColumn("aqi_truncated", air_quality_index())
        .select(
            "obs_id",
            *KEY_COLS,
            "aqi",
            "aqi_truncated",
            avoids_fallback.alias("rescued"),
        )
    )


def pollutant_sub_indices(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute each observation's sub-indices from configurable breakpoints and flag the highest."""
    scale = load_scale(read_table(spark, data_dir, "aqi_breakpoints"))
    scale = {
        name: [b for b in bands if b.c_lo < b.c_hi] for name, bands in scale.items()
    }
    sub_index_df = nans_to_nulls(read_history(spark, data_dir, work_dir)).withColumns(
        {f"{name}_index": sub_index(name, bands) for name, bands in scale.items()}
    )
    max_sub_index = F.greatest(
        *(round_for_comparison(f"{name}_index") for name in scale)
    )
    null_band_id = F.lit(None).cast("bigint")
    cols_by_pollutant = {
        name: {
            STATION_COL: F.col(STATION_COL),
            "concentration": F.col(name),
            "band_id": lookup_band_value(
                name, bands, lambda band: band.band_id, null_band_id
            ),
            "sub_index": F.col(f"{name}_index"),
            "is_dominant": round_for_comparison(f"{name}_index") == max_sub_index,
        }
        for name, bands in scale.items()
    }
    return stack(sub_index_df, ["obs_id"], "pollutant", cols_by_pollutant)


def _classify_scale_position(pollutant: str, bands: Sequence[Band]) -> Column:
    concentration = F.col(pollutant)
    fallback_reason = (
        F.when(concentration.isNull(), "missing")
        .when(concentration < min((band.c_lo for band in bands), default=None), "below")
        .when(concentration > max((band.c_hi for band in bands), default=None), "above")
        .otherwise("between")
    )
    return lookup_band_value(
        pollutant, bands, lambda _: F.lit("in_band"), fallback_reason
    )


def index_fallback_audit(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count the readings that fall back to an AQI of 500, by station, pollutant and cause."""
    scale = load_scale(read_table(spark, data_dir, "aqi_breakpoints"))

    def build_count_aggs(pollutant: str) -> dict[str, Column]:
        position_counts = {
            f"n_{p}": F.count_if(F.col(pollutant) == p) for p in _SCALE_POSITIONS
        }
        return {"n_readings": F.count("*"), **position_counts}

    def audit_fallbacks(readings: DataFrame, _: StationOps) -> DataFrame:
        classified_df = readings.withColumns(
            {p: _classify_scale_position(p, scale[p]) for p in POLLUTANT_COLS}
        )
        return aggregate_and_stack(
            classified_df,
            [STATION_COL],
            "pollutant",
            {p: build_count_aggs(p) for p in scale},
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), audit_fallbacks)


def _with_band(readings: DataFrame) -> DataFrame:
    return readings.withColumn("aqi", air_quality_index()).withColumn(
        "band", health_band("aqi")
    )


def _band_share(partition_col: str) -> Column:
    """Return each band's share of readings; a window partition has at most six rows, one per band."""
    return F.col("n_readings") / F.sum("n_readings").over(
        Window.partitionBy(partition_col)
    )


def time_in_band(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return the count and share of each station's readings in each of the six health bands."""

    def compute_band_shares(readings: DataFrame, _: StationOps) -> DataFrame:
        counts = (
            _with_band(readings)
            .groupBy(STATION_COL, "band")
            .agg(F.count("*").alias("n_readings"))
        )
        return counts.withColumn("share", _band_share(STATION_COL))

    return apply_to_readings(
        read_history(spark, data_dir, work_dir), compute_band_shares
    )


def provider_scale_crosstab(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate the provider's 1 to 5 category against the health band of the computed AQI."""
    readings = deduplicate_observations(read_history(spark, data_dir, work_dir))
    return (
        _with_band(readings.filter("provider_aqi IS NOT NULL"))
        .groupBy("provider_aqi", "band")
        .agg(F.count("*").alias("n_readings"), F.avg("aqi").alias("mean_aqi"))
        .withColumn("share", _band_share("provider_aqi"))
        .select("provider_aqi", "band", "n_readings", "share", "mean_aqi")
    )


def calendar_aqi_profile(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute each station's mean and maximum AQI by hour, day, month, weekday and weekend flag."""

    def compute_profile(readings: DataFrame, _: StationOps) -> DataFrame:
        cols_by_feature = {
            name: {"feature_value": expr}
            for name, expr in calendar_features("ts").items()
        }
        aqi_df = readings.withColumn("aqi", air_quality_index())
        return (
            stack(aqi_df, [STATION_COL, "aqi"], "feature", cols_by_feature)
            .groupBy(STATION_COL, "feature", "feature_value")
            .agg(
                F.count("*").alias("n_readings"),
                F.avg("aqi").alias("mean_aqi"),
                F.max("aqi").alias("max_aqi"),
            )
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), compute_profile)
