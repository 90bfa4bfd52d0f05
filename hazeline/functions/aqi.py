"""US EPA air quality index (AQI) for particulate matter, with health bands and change features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numeric import (
    as_column,
    clip,
    finite,
    round_half_even,
    sql_double,
)


class Band(NamedTuple):
    """An inclusive concentration range (micrograms/m^3) and the AQI values at its bounds."""

    c_lo: float
    c_hi: float
    i_lo: float
    i_hi: float
    band_id: int | None = None

    def holds(self, concentration: str) -> Column:
        low = sql_double(self.c_lo)
        high = sql_double(self.c_hi)
        return F.expr(f"{low} <= {concentration} AND {concentration} <= {high}")

    def index_at(self, concentration: str) -> Column:
        slope = sql_double((self.i_hi - self.i_lo) / (self.c_hi - self.c_lo))
        low = sql_double(self.c_lo)
        base = sql_double(self.i_lo)
        return F.expr(f"{slope} * ({concentration} - {low}) + {base}")


# EPA breakpoints for PM2.5 and PM10.
EPA_BREAKPOINTS = {
    "pm2_5": (
        Band(0.0, 12.0, 0, 50),
        Band(12.1, 35.4, 51, 100),
        Band(35.5, 55.4, 101, 150),
        Band(55.5, 150.4, 151, 200),
        Band(150.5, 250.4, 201, 300),
        Band(250.5, 500.4, 301, 500),
    ),
    "pm10": (
        Band(0.0, 54.0, 0, 50),
        Band(55.0, 154.0, 51, 100),
        Band(155.0, 254.0, 101, 150),
        Band(255.0, 354.0, 151, 200),
        Band(355.0, 424.0, 201, 300),
        Band(425.0, 604.0, 301, 500),
    ),
}
# AQI used when the concentration is missing or falls outside every band.
FALLBACK_AQI = 500.0

# Health bands and their inclusive AQI upper bounds. Anything above the last bound is hazardous.
HEALTH_BANDS = (
    ("Good", 50),
    ("Moderate", 100),
    ("Unhealthy for Sensitive", 150),
    ("Unhealthy", 200),
    ("Very Unhealthy", 300),
)
HAZARDOUS = "Hazardous"
# Health advice only distinguishes the first three bands and treats the rest as hazardous.
ADVICE_BANDS = HEALTH_BANDS[:3]
HEALTH_STATUSES = (*(name for name, _ in ADVICE_BANDS), HAZARDOUS)

MAX_CHANGE_RATE = 10.0


def lookup_band_value(
    concentration: str,
    bands: Sequence[Band],
    value_fn: Callable[[Band], Column | int | None],
    default: Column,
) -> Column:
    """Return ``value_fn(band)`` for the first matching band, or ``default`` if none matches.

    ``concentration`` is a column name or SQL expression.
    """
    if not bands:
        return default
    cases = F
    for band in bands:
        cases = cases.when(band.holds(concentration), value_fn(band))
    return cases.otherwise(default)


def sub_index(concentration: str, bands: Sequence[Band]) -> Column:
    """Compute a pollutant's unrounded sub-index, or 500 if missing, out of range or between bands."""
    # Replace null with NaN, which also matches no band. Avoiding null checks keeps the generated
    # code small enough to compile.
    concentration = f"coalesce({concentration}, double('NaN'))"
    return lookup_band_value(
        concentration,
        bands,
        lambda band: band.index_at(concentration),
        F.lit(FALLBACK_AQI),
    )


def air_quality_index(pm2_5: str = "pm2_5", pm10: str = "pm10") -> Column:
    """Return the larger sub-index rounded to one decimal. Never null and always in [0, 500]."""
    aqi = F.greatest(
        sub_index(pm2_5, EPA_BREAKPOINTS["pm2_5"]),
        sub_index(pm10, EPA_BREAKPOINTS["pm10"]),
    )
    return round_half_even(aqi, 1)


def truncate_concentrations() -> dict[str, Column]:
    """Truncate PM2.5 and PM10 to breakpoint precision so values cannot fall between bands."""
    return {
        "pm2_5": F.floor(finite("pm2_5") * 10) / 10,
        "pm10": F.floor(finite("pm10")).cast("double"),
    }


def _classify_aqi(aqi: Column | str, bands: Sequence[tuple[str, int]]) -> Column:
    aqi = as_column(aqi)
    cases = F.when(aqi.isNull(), None)
    for name, upper_bound in bands:
        cases = cases.when(aqi <= upper_bound, name)
    return cases.otherwise(HAZARDOUS)


def health_band(aqi: Column | str) -> Column:
    """Map the AQI to one of the six health band names."""
    return _classify_aqi(aqi, HEALTH_BANDS)


def health_status(aqi: Column | str) -> Column:
    """Map the AQI to one of the four statuses used for health advice."""
    return _classify_aqi(aqi, ADVICE_BANDS)


def change_features(
    aqi: Column | str, prev_aqi: Column | str, *, fill: bool = True
) -> dict[str, Column]:
    """Compute the absolute and relative change from the previous AQI.

    The rate is clipped to [-10, 10], and an increase from 0 has rate 0. If the previous AQI is null
    or both values are 0, the rate is undefined and is set to 0 if ``fill`` is true, otherwise null.
    """
    aqi = as_column(aqi)
    prev_aqi = as_column(prev_aqi)
    rate = F.when(
        prev_aqi != 0, clip(aqi / prev_aqi - 1, -MAX_CHANGE_RATE, MAX_CHANGE_RATE)
    )
    return {
        "aqi_change": F.coalesce(aqi - prev_aqi, F.lit(0.0)),
        "aqi_change_rate": (
            rate.otherwise(0.0) if fill else rate.when(aqi != prev_aqi, 0.0)
        ),
    }
