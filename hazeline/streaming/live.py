"""Enrich each live feed reading with health advice and AQI change features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazeline.columns import KEY_COLS, STATION_COL
from hazeline.functions.aqi import air_quality_index, change_features, health_status
from hazeline.functions.clock import epoch_micros
from hazeline.operators.cleaning import flatten_feed
from hazeline.operators.dedup import keep_last
from hazeline.operators.running import MAX, Ordering
from hazeline.operators.skew import SkewedStations
from hazeline.operators.stations import StationOps, apply_per_station
from hazeline.sources.folders import materialize, short_lived_tables
from hazeline.sources.lookups import with_recommendations
from hazeline.sources.tables import read_table
from hazeline.sources.versioned import KeyedTable, Table
from hazeline.sources.workspace import Workspace
from hazeline.streaming.replay import StreamJob
from hazeline.streaming.state import deduplicate_by_reading_id

_READING_FIELDS = "reading_id bigint, station_id bigint, ts timestamp_ntz, aqi double"
STATUS_SCHEMA = f"{_READING_FIELDS}, health_status string, advice string"
CHANGE_SCHEMA = (
    f"{_READING_FIELDS}, is_late boolean, aqi_change double, aqi_change_rate double"
)
LATEST_SCHEMA = "station_id bigint, ts timestamp_ntz, aqi double"


def status_writer(path: str, advice: DataFrame, feed: DataFrame) -> DataStreamWriter:
    """Append every reading with its AQI, status and advice to the Parquet table at ``path``."""
    status_df = (
        flatten_feed(feed)
        .select("reading_id", *KEY_COLS, air_quality_index().alias("aqi"))
        .withColumn("health_status", health_status("aqi"))
    )
    enriched_df = with_recommendations(status_df, advice).select(
        *status_df.columns, F.array_join("recommendations", "; ").alias("advice")
    )
    return enriched_df.writeStream.format("parquet").option("path", path)


def stream_health_status(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming reading with its AQI, health status and advice."""
    job = StreamJob(Workspace(spark, work_dir), "health_status")
    advice_df = read_table(spark, data_dir, "health_advice")
    build_writer = partial(status_writer, job.path("status"), advice_df)
    job.replay(data_dir, {"hourly_feed": epoch_micros("received_at")}, build_writer)
    return spark.read.schema(STATUS_SCHEMA).parquet(job.path("status"))


def arrival_order(readings: DataFrame) -> Ordering:
    """Return an ordering by arrival time, then reading ID.

    The ID forms the fractional part of the position, so rows that arrive together can be split
    across slices.
    """
    arrival = F.col("arrival")
    reading_id = F.col("reading_id")
    bounds_df = readings.agg(F.min(arrival), F.min(reading_id), F.max(reading_id))
    min_arrival, min_id, max_id = (bound or 0 for bound in bounds_df.first())
    id_fraction = (reading_id - float(min_id)) / (float(max_id) - float(min_id) + 1)
    return Ordering(
        [STATION_COL], [arrival, reading_id], arrival - min_arrival + id_fraction
    )


def _compute_changes(
    by_arrival: Ordering, readings: DataFrame, stations: StationOps
) -> DataFrame:
    """Flag late readings and compute the AQI change between consecutive on-time readings.

    The previous on-time reading is the earlier arrival with the latest event time, with ties
    going to the first to arrive. This is a running maximum, which, unlike a sequential loop,
    can be computed in slices.
    """
    arrival = F.col("arrival")
    reading_id = F.col("reading_id")
    recency_struct = F.struct("ts", -arrival, F.bitwise_not(reading_id), "aqi")
    running_max_df = stations.running(
        readings, by_arrival, MAX, {"newest": recency_struct}
    )

    high_water_mark = F.greatest("known_ts", "newest.ts")
    from_earlier_batch = F.col("known_ts") == high_water_mark
    previous_aqi = F.when(from_earlier_batch, F.col("known_aqi")).otherwise(
        F.col("newest.aqi")
    )
    is_late = F.coalesce(F.col("ts") <= high_water_mark, F.lit(False))
    change_exprs = change_features("aqi", previous_aqi)
    return running_max_df.select(
        reading_id,
        *KEY_COLS,
        "aqi",
        is_late.alias("is_late"),
        *(F.when(~is_late, expr).alias(name) for name, expr in change_exprs.items()),
    )


def change_writer(
    changes: Table, latest: KeyedTable, feed: DataFrame
) -> DataStreamWriter:
    """Append deduplicated readings with their AQI change.

    ``latest`` stores each station's latest reading. It is a table because per-key streaming state
    would send all of a station's rows in a batch through one task. A retried batch reads the
    table version from before that batch.
    """

    @short_lived_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        state_df = latest.read(before=batch_id).toDF(
            STATION_COL, "known_ts", "known_aqi"
        )
        skewed_stations = SkewedStations.find(materialized_df)
        transform = partial(_compute_changes, arrival_order(materialized_df))
        changes_df = apply_per_station(
            skewed_stations.join(materialized_df, state_df, "left"),
            transform,
            skewed_stations,
        )
        on_time_df = (
            changes.append(changes_df, batch_id)
            .filter("NOT is_late")
            .select(*KEY_COLS, "aqi")
        )
        latest.upsert(keep_last(on_time_df, [STATION_COL], "ts"), batch_id)

    readings_df = flatten_feed(feed.filter("ts IS NOT NULL")).select(
        "reading_id",
        *KEY_COLS,
        epoch_micros("received_at").alias("arrival"),
        air_quality_index().alias("aqi"),
    )
    return deduplicate_by_reading_id(readings_df).writeStream.foreachBatch(
        process_batch
    )


def stream_aqi_change(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute the AQI change between each station's consecutive readings, flagging late ones."""
    job = StreamJob(Workspace(spark, work_dir), "aqi_change")
    changes = Table(spark, job.path("changes"), CHANGE_SCHEMA)
    latest = KeyedTable(spark, job.path("latest"), LATEST_SCHEMA, [STATION_COL])
    sort_keys = {"hourly_feed": epoch_micros("received_at")}
    job.replay(data_dir, sort_keys, partial(change_writer, changes, latest))
    return changes.read()
