"""Small, manually maintained lookup tables: AQI breakpoints and health advice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.columns import POLLUTANT_COLS
from hazeline.functions.aqi import HEALTH_STATUSES, Band

# Sanity limit: an AQI scale has only a few bands, so exceeding this indicates the wrong table.
MAX_BANDS = 1_000


def load_scale(breakpoints_df: DataFrame) -> dict[str, list[Band]]:
    """Collect each pollutant's bands by ascending id, to inline in expressions and avoid a join."""
    bands_df = breakpoints_df.filter(F.col("pollutant").isin(*POLLUTANT_COLS))
    rows = bands_df.orderBy("band_id").take(MAX_BANDS + 1)
    if len(rows) > MAX_BANDS:
        raise ValueError(f"the breakpoint table has more than {MAX_BANDS} bands")
    return {
        name: [
            Band(*(row[f] for f in Band._fields))
            for row in rows
            if row.pollutant == name
        ]
        for name in POLLUTANT_COLS
    }


def with_recommendations(df: DataFrame, advice_df: DataFrame) -> DataFrame:
    """Add the ``recommendations`` for each row's ``health_status``, or null if there is no match.

    The advice table is keyed by status and only four exist, so at most four rows are broadcast.
    """
    lookup_df = advice_df.filter(F.col("health_status").isin(*HEALTH_STATUSES))
    joined_df = df.join(F.broadcast(lookup_df), "health_status", "left")
    return joined_df.select(*df.columns, "recommendations")
