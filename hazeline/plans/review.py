"""Post-ingestion reports on the observation store: data sources, completeness and quality."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import AQI_AND_MEASURE_COLS, STATION_COL
from hazeline.functions.aqi import air_quality_index, health_band
from hazeline.functions.clock import DEFAULT_NOW, slots_between
from hazeline.operators.backlog import due_requests, high_water_marks
from hazeline.operators.capping import is_outlier, with_iqr_limits
from hazeline.operators.quantiles import quartiles_column_name, unpack_quartiles
from hazeline.operators.stations import StationOps, apply_per_station
from hazeline.plans.collection import append_records, collect_backlog
from hazeline.plans.evaluation import band_accuracy
from hazeline.plans.profiling import (
    compute_feature_correlations,
    network_profile,
    rank_value_frequencies,
)
from hazeline.session import run_concurrently
from hazeline.sources.folders import short_lived_tables
from hazeline.sources.observation_store import (
    COLLECTED,
    INCOMING,
    STORED,
    as_observations,
)
from hazeline.sources.tables import read_table
from hazeline.sources.workspace import Workspace

_SOURCES = {"n_initial": STORED, "n_collected": COLLECTED, "n_queued": INCOMING}
_REVIEW_METRICS = ("n_missing", "n_outliers", "n_scored", "n_hits")


def _compute_station_metrics(readings: DataFrame, stations: StationOps) -> DataFrame:
    with_aqi = readings.withColumn("aqi", air_quality_index())
    with_limits = with_iqr_limits(with_aqi, stations, AQI_AND_MEASURE_COLS)
    with_previous_ts = stations.with_previous(with_limits, "ts", "before")
    return with_previous_ts.groupBy(STATION_COL).agg(
        *(
            F.count_if(F.col("origin") == origin).alias(name)
            for name, origin in _SOURCES.items()
        ),
        F.sum(slots_between("before", "ts")).alias("missing_slots"),
        F.max_by("aqi", "ts").alias("latest_aqi"),
        F.avg("aqi").alias("mean_aqi"),
        F.max(unpack_quartiles(F.col(quartiles_column_name("aqi")))["median"]).alias(
            "median_aqi"
        ),
        sum(F.count_if(F.isnull(name)) for name in AQI_AND_MEASURE_COLS).alias(
            "n_missing"
        ),
        sum(F.count_if(is_outlier(name)) for name in AQI_AND_MEASURE_COLS).alias(
            "n_outliers"
        ),
    )


def _build_review(
    watermarks: DataFrame, stored: DataFrame, forecasts: DataFrame
) -> DataFrame:
    accuracy_by_day = band_accuracy(forecasts, as_observations(stored))
    hit_counts = accuracy_by_day.groupBy(STATION_COL).agg(
        *(F.sum(n).alias(n) for n in ("n_scored", "n_hits"))
    )
    aqi_cols = (
        "latest_aqi",
        health_band("latest_aqi").alias("band"),
        "mean_aqi",
        "median_aqi",
    )
    return (
        watermarks.join(
            apply_per_station(
                stored.filter("ts IS NOT NULL"), _compute_station_metrics
            ),
            STATION_COL,
            "left",
        )
        .join(hit_counts, STATION_COL, "left")
        .fillna(0, [*_SOURCES, "missing_slots", *_REVIEW_METRICS])
        .select(
            STATION_COL,
            *_SOURCES,
            "mark",
            "due_slots",
            "missing_slots",
            *aqi_cols,
            *_REVIEW_METRICS,
        )
    )


@short_lived_tables()
def _materialize_output(output: Callable[[], DataFrame]) -> DataFrame:
    return output()


def review_store(
    spark: SparkSession, data_dir: str, *, work_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Report on an existing store as of the start of the job, without modifying it.

    Returns the ``store_review`` table: each station's sources, backlog, gaps, AQI, data quality
    and forecast hits. Also writes tables of due requests, the network profile, value counts and
    correlations, and exports the store as CSV. All outputs are written concurrently.
    """
    workspace = Workspace(spark, work_dir)
    if not workspace.observation_store().table.exists():
        raise FileNotFoundError(f"there is no observation store in {work_dir}")
    stored = workspace.observation_store().read()
    history = as_observations(stored)
    watermarks = high_water_marks(read_table(spark, data_dir, "stations"), history, now)
    forecasts = read_table(spark, data_dir, "published_forecasts")
    write_tasks = (
        lambda: workspace.write_table(
            "store_review", _build_review(watermarks, stored, forecasts)
        ),
        lambda: workspace.write_table("due_requests", due_requests(watermarks)),
        lambda: workspace.write_table("network_profile", network_profile(history)),
        lambda: workspace.write_table(
            "value_frequencies", rank_value_frequencies(history)
        ),
        lambda: workspace.write_table(
            "correlation_matrix", compute_feature_correlations(history)
        ),
        lambda: workspace.observation_export().replace(history),
    )
    return run_concurrently(spark, _materialize_output, write_tasks)[0]


def report_collected_history(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Collect the backlog, merge the queued records, and report on the updated store."""
    root = Workspace(spark, work_dir).root
    collect_backlog(spark, data_dir, now=now, work_dir=root)
    append_records(spark, data_dir, work_dir=root)
    return review_store(spark, data_dir, work_dir=root, now=now)
