"""Time-series jobs: head/tail previews, recent and rolling means, and the network-wide series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, POLLUTANT_COLS, STATION_COL, WEATHER_COLS
from hazeline.functions.aqi import air_quality_index, change_features
from hazeline.functions.clock import epoch_micros
from hazeline.functions.numeric import finite
from hazeline.operators.dedup import top_rows
from hazeline.operators.recent import (
    filter_recent_readings,
    get_latest_readings,
    compute_rolling_means,
)
from hazeline.operators.running import (
    LAST_NON_NULL,
    Ordering,
    with_sliced_running_aggregates,
)
from hazeline.operators.stations import (
    StationOps,
    apply_to_readings,
    deduplicate_observations,
)
from hazeline.sources.workspace import read_history

PREVIEW_READINGS = 5


def series_head_tail(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return the five earliest and five latest readings for each station."""

    def build_preview(readings: DataFrame, _: StationOps) -> DataFrame:
        head = top_rows(readings, [STATION_COL], ["ts"], PREVIEW_READINGS)
        tail = get_latest_readings(readings, PREVIEW_READINGS)
        preview = head.withColumn("side", F.lit("head")).union(
            tail.withColumn("side", F.lit("tail"))
        )
        return preview.select(
            STATION_COL,
            "side",
            "place",
            "ts",
            *POLLUTANT_COLS,
            air_quality_index().alias("aqi"),
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), build_preview)


def recent_weather_means(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute each station's weather means over its last three days and its last three readings."""

    def compute_means(readings: DataFrame, span_label: str) -> DataFrame:
        return readings.groupBy(STATION_COL).agg(
            F.lit(span_label).alias("span"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_readings"),
            *(F.avg(finite(name)).alias(f"mean_{name}") for name in WEATHER_COLS),
        )

    def summarize_spans(readings: DataFrame, stations: StationOps) -> DataFrame:
        three_day_means = compute_means(
            filter_recent_readings(readings, stations), "last_3_days"
        )
        return three_day_means.union(
            compute_means(get_latest_readings(readings), "last_3_readings")
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), summarize_spans)


def rolling_three_day_means(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute AQI and weather means over the 72-hour window ending at each reading."""

    def compute_means(readings: DataFrame, stations: StationOps) -> DataFrame:
        with_aqi = readings.select(
            *KEY_COLS, air_quality_index().alias("aqi"), *WEATHER_COLS
        )
        return compute_rolling_means(with_aqi, stations, ["aqi", *WEATHER_COLS])

    return apply_to_readings(read_history(spark, data_dir, work_dir), compute_means)


def network_series_change(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute the network-wide maximum AQI per timestamp and its change from the previous one."""
    max_aqi = (
        deduplicate_observations(read_history(spark, data_dir, work_dir))
        .groupBy("ts")
        .agg(
            F.count("*").alias("n_stations"),
            F.max(air_quality_index()).alias("worst_aqi"),
        )
    )
    by_time = Ordering([], [F.col("ts")], epoch_micros("ts"))
    with_previous = with_sliced_running_aggregates(
        max_aqi, by_time, LAST_NON_NULL, {"previous": F.col("worst_aqi")}
    )
    return with_previous.withColumns(change_features("worst_aqi", "previous")).drop(
        "previous"
    )
