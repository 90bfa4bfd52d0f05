"""Streaming ingestion: pair API responses, append records and track resume positions.

Each ``*_writer`` defines a query on any streaming source. The matching ``stream_*`` job replays
the stored table through that query and returns its output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazeline.columns import KEY_COLS, MEASURE_COLS, STATION_COL
from hazeline.functions.clock import MICROS_PER_SLOT, shift
from hazeline.operators.backlog import (
    SERVICES,
    SLOT_KEY,
    both_services,
    complete_records,
    first_usable_answers,
    if_usable,
)
from hazeline.operators.cleaning import alias_columns
from hazeline.sources.observation_store import INCOMING, ObservationStore
from hazeline.sources.tables import MEASURE_FIELDS
from hazeline.sources.versioned import KeyedTable, Table
from hazeline.sources.workspace import Workspace
from hazeline.streaming.replay import StreamJob
from hazeline.streaming.state import (
    BATCH_TIME,
    for_each_update,
    is_current_batch,
    single_batch_time,
    with_batch_time,
)

RECORD_SCHEMA = f"station_id bigint, ts timestamp_ntz, {MEASURE_FIELDS}"
MARK_SCHEMA = (
    "station_id bigint, n_rows bigint, first_ts timestamp_ntz, mark timestamp_ntz, "
    "next_slot timestamp_ntz"
)


def records_writer(
    records: Table, weather: DataFrame, pollution: DataFrame
) -> DataStreamWriter:
    """Append a slot's record once both responses have arrived, buffering the first in state."""
    arrival_times = {
        service: single_batch_time(if_usable(service, F.col(BATCH_TIME)))
        for service in SERVICES
    }
    slots_df = (
        with_batch_time(both_services(weather, pollution))
        .groupBy(*SLOT_KEY)
        .agg(*alias_columns(first_usable_answers()), *alias_columns(arrival_times))
    )
    updated_slots_df = slots_df.filter(
        is_current_batch("weather") | is_current_batch("pollution")
    )
    return for_each_update(
        complete_records(updated_slots_df).drop("weather_id"), records.append
    )


def stream_collect_records(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build observation records from weather and pollution responses arriving in any order."""
    job = StreamJob(Workspace(spark, work_dir), "collect_records")
    records = Table(spark, job.path("records"), RECORD_SCHEMA)
    sort_keys = {f"{service}_responses": F.col("response_id") for service in SERVICES}
    job.replay(data_dir, sort_keys, partial(records_writer, records))
    return records.read()


def store_writer(store: ObservationStore, records: DataFrame) -> DataStreamWriter:
    """Add each micro-batch to the store. Existing keys are skipped, so retries are idempotent."""
    return records.writeStream.foreachBatch(
        lambda batch_df, _: store.add(batch_df, INCOMING, "record_id")
    )


def stream_append_records(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Append incoming records to the observation store and return the inserted rows."""
    workspace = Workspace(spark, work_dir)
    store = workspace.started_store(data_dir)
    job = StreamJob(workspace, "append_records")
    sort_keys = {"incoming_records": F.col("record_id")}
    job.replay(data_dir, sort_keys, partial(store_writer, store), instalments=3)
    appended_df = store.read().filter(F.col("origin") == INCOMING)
    return appended_df.select(
        F.col("source_id").alias("record_id"), *KEY_COLS, *MEASURE_COLS
    )


def marks_writer(marks: KeyedTable, observations: DataFrame) -> DataStreamWriter:
    """Upsert the row count, first timestamp and resume position of each station in a batch."""
    positions_df = observations.groupBy(STATION_COL).agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("mark"),
        shift(F.max("ts"), MICROS_PER_SLOT).alias("next_slot"),
    )
    return positions_df.writeStream.outputMode("update").foreachBatch(marks.upsert)


def stream_resume_marks(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Track each station's resume position across restarts without rereading history."""
    job = StreamJob(Workspace(spark, work_dir), "resume_marks")
    marks = KeyedTable(spark, job.path("marks"), MARK_SCHEMA, [STATION_COL])
    job.replay(
        data_dir, {"observations": F.col("obs_id")}, partial(marks_writer, marks)
    )
    return marks.read()
