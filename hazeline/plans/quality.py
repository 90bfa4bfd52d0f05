"""Data quality jobs: clean the raw history and report duplicates and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, MEASURE_COLS, STATION_COL
from hazeline.functions.clock import MICROS_PER_SLOT, shift, slots_between
from hazeline.operators.cleaning import nans_to_nulls
from hazeline.operators.stations import StationOps, apply_to_readings, apply_per_station
from hazeline.sources.workspace import read_history


def clean_observations(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Keep the first-written row per station and timestamp, and add a time-ordered ``seq_no``."""

    def add_seq_no(readings: DataFrame, stations: StationOps) -> DataFrame:
        return stations.with_number(readings, "seq_no").select(
            *KEY_COLS, "seq_no", "obs_id", *MEASURE_COLS
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), add_seq_no)


def duplicate_report(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count exact duplicates and null, repeated and conflicting timestamps per station."""

    def count_duplicates(observations: DataFrame, _: StationOps) -> DataFrame:
        version_counts = (
            nans_to_nulls(observations).groupBy(*KEY_COLS, *MEASURE_COLS).count()
        )
        key_counts = version_counts.groupBy(*KEY_COLS).agg(
            F.sum("count").alias("rows"), F.count("*").alias("versions")
        )
        has_timestamp = F.col("ts").isNotNull()
        return key_counts.groupBy(STATION_COL).agg(
            F.sum("rows").alias("n_rows"),
            F.sum(F.when(has_timestamp, 0).otherwise(F.col("rows"))).alias("no_ts"),
            F.sum(F.col("rows") - F.col("versions")).alias("extra_copies"),
            F.count_if(has_timestamp & (F.col("rows") > 1)).alias("repeated_times"),
            F.count_if(has_timestamp & (F.col("versions") > 1)).alias(
                "conflicting_times"
            ),
        )

    return apply_per_station(read_history(spark, data_dir, work_dir), count_duplicates)


def observation_gaps(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Find gaps of over five hours between consecutive readings and count their missing slots."""

    def find_gaps(readings: DataFrame, stations: StationOps) -> DataFrame:
        with_previous_ts = stations.with_previous(
            readings.select(*KEY_COLS), "ts", "last_before"
        )
        return with_previous_ts.filter(
            F.col("ts") > shift("last_before", MICROS_PER_SLOT)
        ).select(
            STATION_COL,
            "last_before",
            F.col("ts").alias("first_after"),
            slots_between("last_before", "ts").alias("missing_slots"),
        )

    return apply_to_readings(read_history(spark, data_dir, work_dir), find_gaps)
