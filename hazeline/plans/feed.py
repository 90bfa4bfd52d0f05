"""Jobs on the provider's hourly feed: downsample it to slots and measure how fast AQI changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, POLLUTANT_COLS, STATION_COL
from hazeline.functions.aqi import air_quality_index
from hazeline.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SLOT,
    epoch_micros,
    floor_div,
    period_number,
    period_start,
    time_label,
)
from hazeline.operators.cleaning import flatten_feed, stack
from hazeline.operators.dedup import keep_first, top_rows
from hazeline.operators.stations import StationOps, apply_per_station
from hazeline.sources.tables import read_table

LAG_HOURS = (1, 5, 24)
TREND_POINTS = 7

_BLOCK_HOURS = 1_000
_EVENT_ORDER = ("ts", "reading_id")


def _read_timestamped_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_feed(
        read_table(spark, data_dir, "hourly_feed").filter("ts IS NOT NULL")
    )


def sample_feed_to_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to each station's earliest reading in the first hour of each five-hour slot."""
    first_hour_df = _read_timestamped_feed(spark, data_dir).filter(
        F.pmod(epoch_micros("ts"), F.lit(MICROS_PER_SLOT)) < MICROS_PER_HOUR
    )
    slotted_df = first_hour_df.withColumn("slot", period_start("ts", MICROS_PER_SLOT))
    sampled_df = top_rows(slotted_df, [STATION_COL, "slot"], _EVENT_ORDER, 1)
    return sampled_df.select(
        STATION_COL, "slot", "reading_id", "ts", "provider_aqi", *POLLUTANT_COLS
    )


def sampling_interval_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the sampling interval by how often station AQI is unchanged after 1, 5 and 24 hours."""
    hour, aqi = F.col("hour"), F.col("aqi")
    readings = _read_timestamped_feed(spark, data_dir).withColumn(
        "hour", period_number("ts", MICROS_PER_HOUR)
    )
    hourly_df = top_rows(readings, [STATION_COL, "hour"], _EVENT_ORDER, 1)

    # Partition each series into blocks, copying each block's last day into the next for lag lookups.
    primary_block = floor_div(hour, _BLOCK_HOURS)
    blocks = F.sequence(primary_block, floor_div(hour + max(LAG_HOURS), _BLOCK_HOURS))
    block_window = Window.partitionBy(STATION_COL, "block").orderBy("hour")
    lagged_df = (
        hourly_df.select(STATION_COL, hour, air_quality_index().alias("aqi"))
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                f"aqi_{lag}": F.max(aqi).over(block_window.rangeBetween(-lag, -lag))
                for lag in LAG_HOURS
            }
        )
        .filter(F.col("block") == primary_block)
    )
    changes = {lag: {"change": F.abs(aqi - F.col(f"aqi_{lag}"))} for lag in LAG_HOURS}
    is_unchanged = F.col("change") == 0
    return (
        stack(lagged_df, [STATION_COL], "lag_hours", changes)
        .filter("change IS NOT NULL")
        .groupBy(STATION_COL, "lag_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(is_unchanged).alias("n_same"),
            F.avg(is_unchanged.cast("int")).alias("same_share"),
            F.avg("change").alias("mean_abs_change"),
        )
    )


def recent_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard trend points: mean AQI for each station's last seven hours with readings."""

    def compute_trend(feed: DataFrame, _: StationOps) -> DataFrame:
        hourly_df = (
            keep_first(feed, KEY_COLS, "reading_id")
            .groupBy(
                STATION_COL, period_start("ts", MICROS_PER_HOUR).alias("hour_start")
            )
            .agg(
                F.count("*").alias("n_readings"),
                F.avg(air_quality_index()).alias("mean_aqi"),
            )
        )
        point_no = F.row_number().over(
            Window.partitionBy(STATION_COL).orderBy("hour_start")
        )
        return top_rows(
            hourly_df, [STATION_COL], [F.desc("hour_start")], TREND_POINTS
        ).select(
            STATION_COL,
            "hour_start",
            point_no.alias("point_no"),
            "n_readings",
            "mean_aqi",
            time_label("hour_start").alias("time_label"),
        )

    return apply_per_station(_read_timestamped_feed(spark, data_dir), compute_trend)
