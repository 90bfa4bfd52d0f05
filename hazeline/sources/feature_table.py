"""The versioned feature table used for model training, and its metadata."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, STATION_COL
from hazeline.functions.clock import RECENT_WINDOW_MICROS, shift
from hazeline.sources.folders import (
    materialize,
    read_json,
    short_lived_tables,
    write_json,
)
from hazeline.sources.monthly import MonthlyTable, get_distinct_months
from hazeline.sources.sizes import broadcast_if_small
from hazeline.sources.versioned import KeyedTable

NAME = "aqi_features"
DESCRIPTION = (
    "Capped readings of every station, with their index, calendar and change features."
)

# Column name -> (data type, description), in schema order.
COLUMNS = {
    "station_id": ("bigint", "The station that took the reading."),
    "ts": ("timestamp_ntz", "When the reading was taken, on the network's clock."),
    "aqi": (
        "double",
        "US EPA index of the clipped concentrations, 0 to 500; the label.",
    ),
    "pm2_5": (
        "double",
        "Particles up to 2.5 µm, in µg/m³, clipped to the scale; 0 if missing.",
    ),
    "pm10": (
        "double",
        "Particles up to 10 µm, in µg/m³, clipped to the scale; 0 if missing.",
    ),
    "temperature": (
        "double",
        "Air temperature in °C, within the station's fences; 0 if missing.",
    ),
    "humidity": ("int", "Relative humidity in percent, never capped; 0 if missing."),
    "wind_speed": (
        "double",
        "Wind speed in m/s, within the station's fences; 0 if missing.",
    ),
    "hour": ("int", "Clock hour of ts, 0 to 23."),
    "day": ("int", "Day of ts within its month, from 1."),
    "month": ("int", "Month of ts, January being 1."),
    "weekday": ("int", "Weekday of ts, Monday being 0."),
    "is_weekend": ("int", "1 if ts falls on a Saturday or Sunday, else 0."),
    "aqi_change": (
        "double",
        "Index minus the station's previous index; 0 on its first reading.",
    ),
    "aqi_change_rate": (
        "double",
        "That change relative to the previous index, within ±10.",
    ),
}
_PROPERTIES_FILE = "_table.json"


class PrimaryKeyError(ValueError):
    """Raised when rows have null or duplicate primary keys."""


def check_primary_key(df: DataFrame) -> None:
    """Raise :class:`PrimaryKeyError` if any ``(station_id, ts)`` key has a null or a duplicate."""
    key_counts_df = df.groupBy(*KEY_COLS).count()
    invalid_keys_df = key_counts_df.filter(
        "count > 1 OR station_id IS NULL OR ts IS NULL"
    )
    examples = invalid_keys_df.orderBy(*KEY_COLS).take(3)
    if examples:
        raise PrimaryKeyError(f"null or repeated primary keys, such as {examples}")


class FeatureTable(MonthlyTable, KeyedTable):
    """Features keyed by station and timestamp. Each write validates the key and saves metadata.

    The metadata includes ``store_commit``, the observation store commit the rows are derived from.
    """

    def __init__(
        self, spark: SparkSession, root: str, store_commit: int, version: int = 1
    ):
        schema = ", ".join(f"{name} {dtype}" for name, (dtype, _) in COLUMNS.items())
        super().__init__(spark, f"{root}/{NAME}/v{version}", schema, KEY_COLS)
        self.store_commit = store_commit
        self.version = version

    def properties(self) -> dict[str, Any]:
        """Return the saved metadata: name, version, primary key, columns and ``store_commit``."""
        return read_json(self.spark, f"{self.commits()[-1].path}/{_PROPERTIES_FILE}")

    def last_days(self) -> DataFrame:
        """Return the rows less than three days older than their station's latest reading.

        Only the key columns are scanned in full. Complete rows are read only from the month
        partitions that overlap a station's window.
        """
        latest_df = materialize(
            self.read().groupBy(STATION_COL).agg(F.max("ts").alias("last_ts"))
        )
        cutoff = shift("last_ts", -RECENT_WINDOW_MICROS)
        pruned_df = self.in_months(
            get_distinct_months(latest_df, cutoff, "last_ts")
        ).read()
        joined_df = pruned_df.join(broadcast_if_small(latest_df), STATION_COL)
        return joined_df.filter(F.col("ts") > cutoff).drop("last_ts")

    @short_lived_tables()
    def _write(self, rows: DataFrame, folder: str) -> None:
        # Unlike caching, this coalesces partitions by size, which avoids many small files per month.
        rows = materialize(rows.select(*COLUMNS))
        check_primary_key(rows)
        output_cols = [
            F.col(name).cast(dtype).alias(name, metadata={"comment": description})
            for name, (dtype, description) in COLUMNS.items()
        ]
        super()._write(rows.select(output_cols), folder)
        properties = {
            "name": NAME,
            "version": self.version,
            "description": DESCRIPTION,
            "primary_key": self.key,
            "columns": COLUMNS,
            "store_commit": self.store_commit,
        }
        write_json(self.spark, f"{folder}/{_PROPERTIES_FILE}", properties)
