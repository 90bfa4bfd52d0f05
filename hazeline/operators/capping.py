"""Outlier capping: clip weather to per-station IQR bounds and pollutants to the AQI scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.columns import POLLUTANT_COLS, STATION_COL
from hazeline.functions.aqi import EPA_BREAKPOINTS
from hazeline.functions.numeric import clip, round_for_comparison, round_half_even
from hazeline.operators.cleaning import aggregate_and_stack
from hazeline.operators.quantiles import (
    compute_iqr_bounds,
    quartiles_column_name,
    unpack_quartiles,
)
from hazeline.operators.stations import StationOps

# Pollution spikes are real and humidity is naturally bounded, so neither is capped to IQR bounds.
IQR_CAPPED_COLUMNS = ("temperature", "wind_speed")
CAPPED_COLUMNS = (*IQR_CAPPED_COLUMNS, *POLLUTANT_COLS)


def lower_limit(column: str) -> Column:
    return F.col(f"{column}_lower")


def upper_limit(column: str) -> Column:
    return F.col(f"{column}_upper")


def get_scale_limits(pollutant: str) -> tuple[float, float]:
    """Return the pollutant's minimum and maximum concentration on the AQI scale."""
    bands = EPA_BREAKPOINTS[pollutant]
    return bands[0].c_lo, bands[-1].c_hi


def clip_concentrations() -> dict[str, Column]:
    """Return expressions that clip both pollutant concentrations to the AQI scale."""
    return {name: clip(name, *get_scale_limits(name)) for name in POLLUTANT_COLS}


def compute_iqr_limits(columns: Sequence[str]) -> dict[str, Column]:
    """Compute each column's IQR bounds from its quartiles column, rounded to six decimals."""
    limits = {}
    for name in columns:
        quartiles = unpack_quartiles(F.col(quartiles_column_name(name)))
        limits[f"{name}_lower"], limits[f"{name}_upper"] = compute_iqr_bounds(
            quartiles["q1"], quartiles["q3"]
        )
    return {name: round_for_comparison(limit) for name, limit in limits.items()}


def with_iqr_limits(
    readings: DataFrame, stations: StationOps, columns: Sequence[str]
) -> DataFrame:
    """Add per-station quartiles and IQR bounds for each column."""
    return stations.with_quartiles(readings, columns).withColumns(
        compute_iqr_limits(columns)
    )


def with_limits(readings: DataFrame, stations: StationOps) -> DataFrame:
    """Add lower and upper limits for all four capped measures."""
    limits = {}
    for name in POLLUTANT_COLS:
        limits[f"{name}_lower"], limits[f"{name}_upper"] = map(
            F.lit, get_scale_limits(name)
        )
    return with_iqr_limits(readings, stations, IQR_CAPPED_COLUMNS).withColumns(limits)


def is_outlier(column: str) -> Column:
    """Check whether the value is strictly outside its limits; null if value or limits are null."""
    return (F.col(column) < lower_limit(column)) | (F.col(column) > upper_limit(column))


def cap_values() -> dict[str, Column]:
    """Return expressions that clip the four measures to the limits added by :func:`with_limits`."""
    return {
        name: clip(name, lower_limit(name), upper_limit(name))
        for name in CAPPED_COLUMNS
    }


def audit_capping(readings: DataFrame, stations: StationOps) -> DataFrame:
    """Report the limits and the min/max before and after capping, per station and measure.

    Weather statistics are rounded to two decimals.
    """

    def build_aggregates(column: str) -> dict[str, Column]:
        # Capping is monotonic, so clipping the raw min/max gives the min/max of the capped values.
        lower = F.max(lower_limit(column))
        upper = F.max(upper_limit(column))
        aggregates = {
            "before_min": F.min(column),
            "before_max": F.max(column),
            "after_min": clip(F.min(column), lower, upper),
            "after_max": clip(F.max(column), lower, upper),
            "lower_cap": lower,
            "upper_cap": upper,
        }
        if column in POLLUTANT_COLS:
            return aggregates
        return {name: round_half_even(value, 2) for name, value in aggregates.items()}

    rows = {name: build_aggregates(name) for name in CAPPED_COLUMNS}
    return aggregate_and_stack(
        with_limits(readings, stations), [STATION_COL], "measure", rows
    )
