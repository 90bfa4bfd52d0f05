"""Refresh the forecast incrementally as records arrive, without retraining."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazeline.columns import STATION_COL
from hazeline.functions.clock import DEFAULT_NOW, timestamp_ntz_lit
from hazeline.models.saved import SavedModel
from hazeline.operators.forecast import (
    for_coming_days,
    forecast_lines,
    three_day_outlook,
)
from hazeline.operators.stations import apply_per_station, apply_per_affected_station
from hazeline.plans.forecasting import model_before_queue
from hazeline.sources.folders import short_lived_tables
from hazeline.sources.forecast_files import ForecastFiles
from hazeline.sources.observation_store import INCOMING, ObservationStore
from hazeline.sources.workspace import Workspace
from hazeline.streaming.replay import StreamJob


def forecast_writer(
    store: ObservationStore,
    forecast: ForecastFiles,
    model: SavedModel,
    now: datetime,
    records: DataFrame,
) -> DataStreamWriter:
    """Store each micro-batch, then recompute the forecast for the stations in it.

    Every station in the batch is recomputed, not only those with new keys, so a retry completes
    a batch that failed between the two steps.
    """

    @short_lived_tables()
    def process_batch(batch_df: DataFrame, _: int) -> None:
        timestamped_df = batch_df.filter("ts IS NOT NULL")
        store.add(timestamped_df, INCOMING, "record_id")
        outlooks_df = apply_per_affected_station(
            store.readings(), timestamped_df, three_day_outlook
        )
        forecast.upsert(
            forecast_lines(for_coming_days(outlooks_df, timestamp_ntz_lit(now)), model)
        )

    return records.writeStream.foreachBatch(process_batch)


def stream_refresh_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refresh the published forecast as records arrive, and return it with ``last_ts``.

    If no forecast exists yet, initialize one for all stations from historical data.
    """
    workspace = Workspace(spark, work_dir)
    model = model_before_queue(workspace, data_dir, model_dir)
    store = workspace.started_store(data_dir)

    job = StreamJob(workspace, "refresh_forecast")
    forecast = workspace.forecast_files()
    forecast.resume()
    if not forecast.exists():
        outlooks_df = apply_per_station(store.readings(), three_day_outlook)
        forecast.replace(
            forecast_lines(for_coming_days(outlooks_df, timestamp_ntz_lit(now)), model)
        )
    build_writer = partial(forecast_writer, store, forecast, model, now)
    job.replay(data_dir, {"incoming_records": F.col("record_id")}, build_writer)
    latest_ts_df = (
        store.readings().groupBy(STATION_COL).agg(F.max("ts").alias("last_ts"))
    )
    return forecast.read().join(latest_ts_df, STATION_COL)
