"""Per-station dashboard jobs: current tile, forecast cards, latest status and health tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import STATION_COL, WEATHER_COLS
from hazeline.functions.aqi import air_quality_index, health_band, health_status
from hazeline.functions.clock import date_label, time_label
from hazeline.operators.dedup import top_rows
from hazeline.operators.recent import get_latest_readings
from hazeline.operators.stations import StationOps, apply_to_readings
from hazeline.sources.forecast_files import validate_lines
from hazeline.sources.lookups import with_recommendations
from hazeline.sources.tables import read_table
from hazeline.sources.workspace import Workspace, read_history

NUM_FORECAST_CARDS = 3


def _read_latest_forecast_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None, n_lines: int
) -> DataFrame:
    """Return the first ``n_lines`` of each station's latest forecast file if all its lines are valid.

    Reads the forecast files published in ``work_dir`` if given, otherwise ``published_forecasts``.
    """
    if work_dir:
        lines = validate_lines(Workspace(spark, work_dir).forecast_files().lines())
    else:
        lines = validate_lines(read_table(spark, data_dir, "published_forecasts"))
    invalid_issued_at = F.when(~F.col("is_readable"), F.col("issued_at"))
    valid_latest_files = (
        lines.groupBy(STATION_COL)
        .agg(
            F.max("issued_at").alias("issued_at"),
            F.max(invalid_issued_at).alias("last_broken"),
        )
        .filter("last_broken IS DISTINCT FROM issued_at")
    )
    first_lines = top_rows(
        lines, [STATION_COL], [F.desc("issued_at"), "line_id"], n_lines
    )
    return first_lines.join(valid_latest_files, [STATION_COL, "issued_at"], "left_semi")


def dashboard_current(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build station tiles with AQI, weather, status and advice, zero-filled if no valid forecast."""
    aqi_midpoint = (F.col("aqi_min").cast("bigint") + F.col("aqi_max")) / 2
    current_forecast = _read_latest_forecast_lines(spark, data_dir, work_dir, 1).select(
        STATION_COL,
        F.lit(True).alias("has_forecast"),
        aqi_midpoint.cast("int").alias("current_aqi"),
        *WEATHER_COLS,
    )
    tiles = (
        read_table(spark, data_dir, "stations")
        .select(STATION_COL, "station_name")
        .join(current_forecast, STATION_COL, "left")
        .fillna(
            {"has_forecast": False, "current_aqi": 0, **dict.fromkeys(WEATHER_COLS, 0)}
        )
        .withColumn("health_status", health_status("current_aqi"))
    )
    return with_recommendations(tiles, read_table(spark, data_dir, "health_advice"))


def dashboard_forecast_cards(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build each station's three forecast cards, with the first one highlighted."""
    return _read_latest_forecast_lines(
        spark, data_dir, work_dir, NUM_FORECAST_CARDS
    ).select(
        STATION_COL,
        F.col("place").alias("card_no"),
        (F.col("place") == 1).alias("is_highlighted"),
        "day_name",
        "forecast_date",
        date_label("forecast_date").alias("date_label"),
        "aqi_min",
        "aqi_max",
    )


def latest_station_status(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return each station's latest measured AQI, health band and change from the prior reading."""

    def compute_status(readings: DataFrame, _: StationOps) -> DataFrame:
        latest_readings = get_latest_readings(readings, 2).withColumn(
            "aqi", air_quality_index()
        )
        return latest_readings.groupBy(STATION_COL).agg(
            F.max("ts").alias("ts"),
            F.max_by("aqi", "ts").alias("aqi"),
            (F.max_by("aqi", "ts") - F.min_by("aqi", "ts")).alias("aqi_change"),
        )

    latest_status = apply_to_readings(
        read_history(spark, data_dir, work_dir), compute_status
    )
    return (
        read_table(spark, data_dir, "stations")
        .select(STATION_COL, "station_name")
        .join(latest_status, STATION_COL, "left")
        .withColumns({"band": health_band("aqi"), "time_label": time_label("ts")})
    )


def health_advice_tips(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return one row per station and health tip, based on the station's latest measured AQI."""
    timestamped_df = read_history(spark, data_dir, work_dir).filter("ts IS NOT NULL")
    latest_readings = (
        top_rows(timestamped_df, [STATION_COL], [F.desc("ts"), "obs_id"], 1)
        .withColumn("aqi", air_quality_index())
        .withColumn("health_status", health_status("aqi"))
    )
    return (
        with_recommendations(
            latest_readings, read_table(spark, data_dir, "health_advice")
        )
        .select("*", F.posexplode("recommendations").alias("tip_no", "tip"))
        .select(
            STATION_COL,
            (F.col("tip_no") + 1).alias("tip_no"),
            "ts",
            "aqi",
            "health_status",
            "tip",
        )
    )
