"""Feature engineering: build training and prediction rows from readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.columns import (
    CHANGE_COLS,
    FEATURE_COLS,
    KEY_COLS,
    LABEL_COL,
    MEASURE_COLS,
    POLLUTANT_COLS,
    STATION_COL,
    WEATHER_COLS,
)
from hazeline.functions.aqi import air_quality_index, change_features
from hazeline.functions.clock import (
    MICROS_PER_DAY,
    RECENT_WINDOW_MICROS,
    calendar_features,
    shift,
)
from hazeline.functions.numeric import clip
from hazeline.operators.capping import (
    IQR_CAPPED_COLUMNS,
    clip_concentrations,
    compute_iqr_limits,
    lower_limit,
    upper_limit,
    with_iqr_limits,
)
from hazeline.operators.cleaning import fill_with_zero, nans_to_nulls
from hazeline.operators.dedup import keep_last, top_rows
from hazeline.operators.stations import StationOps

FORECAST_DAYS = 3


def with_derived_features(
    readings: DataFrame, stations: StationOps, *, fill: bool
) -> DataFrame:
    """Add AQI, calendar and change features. With ``fill``, change features are never null."""
    aqi_df = readings.withColumn(LABEL_COL, air_quality_index())
    return stations.with_previous(aqi_df, LABEL_COL, "previous_aqi").withColumns(
        {
            **calendar_features("ts"),
            **change_features(LABEL_COL, "previous_aqi", fill=fill),
        }
    )


def raw_features(readings: DataFrame, stations: StationOps) -> DataFrame:
    """Build AQI, calendar and change features without capping outliers or filling nulls."""
    return with_derived_features(readings, stations, fill=False).select(
        *KEY_COLS, LABEL_COL, *FEATURE_COLS
    )


def _with_aqi_and_quartiles(
    readings: DataFrame, stations: StationOps, *keep: str
) -> DataFrame:
    """Clip concentrations, then add the AQI and the quartiles needed for the IQR bounds."""
    clipped = readings.withColumns(clip_concentrations())
    aqi_df = clipped.select(
        *KEY_COLS,
        *POLLUTANT_COLS,
        *WEATHER_COLS,
        *keep,
        air_quality_index().alias(LABEL_COL),
    )
    return stations.with_quartiles(aqi_df, IQR_CAPPED_COLUMNS)


def _finalize_features(
    aqi_df: DataFrame, stations: StationOps, *keep: str
) -> DataFrame:
    # Spark evaluates a station's windows in a single pass if no columns are derived between them.
    lagged = stations.with_previous(aqi_df, LABEL_COL, "previous_aqi")
    capped_exprs = {
        name: clip(name, lower_limit(name), upper_limit(name))
        for name in IQR_CAPPED_COLUMNS
    }
    features = lagged.withColumns(compute_iqr_limits(IQR_CAPPED_COLUMNS)).withColumns(
        {
            **capped_exprs,
            **calendar_features("ts"),
            **change_features(LABEL_COL, "previous_aqi"),
        }
    )
    return fill_with_zero(features, [*POLLUTANT_COLS, *WEATHER_COLS]).select(
        *KEY_COLS, LABEL_COL, *FEATURE_COLS, *keep
    )


def model_features(readings: DataFrame, stations: StationOps, *keep: str) -> DataFrame:
    """Build model input rows: cap outliers, derive features, then fill remaining nulls with 0."""
    return _finalize_features(
        _with_aqi_and_quartiles(readings, stations, *keep), stations, *keep
    )


def build_recent_features(readings: DataFrame, stations: StationOps) -> DataFrame:
    """Return :func:`model_features` rows less than three days older than their station's latest."""
    with_last_ts = stations.with_totals(
        _with_aqi_and_quartiles(readings, stations), {"last_ts": F.max("ts")}
    )
    features = _finalize_features(with_last_ts, stations, "last_ts")
    return features.filter(F.col("ts") > shift("last_ts", -RECENT_WINDOW_MICROS)).drop(
        "last_ts"
    )


def changed_features(readings: DataFrame, stations: StationOps) -> DataFrame:
    """Return the :func:`model_features` rows added or updated by readings flagged ``is_new``.

    An existing row can change when the IQR bounds shift or it gets a new preceding row. Old and
    current values are computed on the same row to avoid a join.
    """
    old_names = {name: f"former_{name}" for name in (*IQR_CAPPED_COLUMNS, *CHANGE_COLS)}
    capped_cols = [
        *IQR_CAPPED_COLUMNS,
        *(old_names[name] for name in IQR_CAPPED_COLUMNS),
    ]
    is_existing = ~F.col("is_new")
    with_old_values = readings.withColumns(
        {
            old_names[name]: F.when(is_existing, F.col(name))
            for name in IQR_CAPPED_COLUMNS
        }
    )
    selected_cols = [
        *KEY_COLS,
        *POLLUTANT_COLS,
        *WEATHER_COLS,
        *(old_names[name] for name in IQR_CAPPED_COLUMNS),
        "is_new",
    ]
    aqi_df = (
        with_iqr_limits(with_old_values.select(selected_cols), stations, capped_cols)
        .withColumns(
            {
                name: clip(name, lower_limit(name), upper_limit(name))
                for name in capped_cols
            }
        )
        .withColumns(clip_concentrations())
        .select(*selected_cols, air_quality_index().alias(LABEL_COL))
    )
    lag_inputs = {
        "previous": F.col(LABEL_COL),
        "former_previous": F.when(is_existing, F.col(LABEL_COL)),
    }
    old_changes = change_features(LABEL_COL, "former_previous")
    features = stations.with_latest(aqi_df, lag_inputs).withColumns(
        {
            **change_features(LABEL_COL, "previous"),
            **{old_names[n]: old_changes[n] for n in CHANGE_COLS},
        }
    )
    has_changed = F.array(*old_names) != F.array(*old_names.values())
    filled = fill_with_zero(features, [*POLLUTANT_COLS, *WEATHER_COLS, *capped_cols])
    changed = filled.filter(F.col("is_new") | has_changed).withColumns(
        calendar_features("ts")
    )
    return changed.select(*KEY_COLS, LABEL_COL, *FEATURE_COLS)


def union_history_and_queue(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Union observations with queued records (flagged ``is_new``), dropping null timestamps."""

    def tag_source(df: DataFrame, id_col: str, is_new: bool) -> DataFrame:
        precedence = F.lit(is_new).alias("is_new"), F.col(id_col).alias("row_id")
        return df.filter("ts IS NOT NULL").select(*KEY_COLS, *MEASURE_COLS, *precedence)

    return tag_source(observations, "obs_id", False).union(
        tag_source(records, "record_id", True)
    )


def build_merged_features(df: DataFrame, stations: StationOps) -> DataFrame:
    """Deduplicate :func:`union_history_and_queue` rows and build features, keeping ``is_new``."""
    readings = nans_to_nulls(top_rows(df, KEY_COLS, ["is_new", "row_id"], 1))
    return model_features(readings, stations, "is_new")


def build_future_features(features: DataFrame) -> DataFrame:
    """Shift each station's latest feature row 1, 2 and 3 days ahead.

    Measures are carried forward, calendar features are recomputed, and change features are 0
    because the AQI is assumed constant. ``last_aqi`` holds the latest row's AQI.
    """
    latest = keep_last(features, [STATION_COL], "ts").withColumnRenamed(
        LABEL_COL, "last_aqi"
    )
    return (
        latest.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS)))
        )
        .withColumn("ts", shift("ts", F.col("days_ahead") * MICROS_PER_DAY))
        .withColumns(
            {**calendar_features("ts"), **dict.fromkeys(CHANGE_COLS, F.lit(0.0))}
        )
        .select(*KEY_COLS, "days_ahead", "last_aqi", *FEATURE_COLS)
    )
