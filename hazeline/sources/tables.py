"""Schemas and readers for the monitoring network's input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEASURE_FIELDS = (
    "provider_aqi int, pm2_5 double, pm10 double, "
    "temperature double, humidity int, wind_speed double"
)
_RESPONSE_FIELDS = (
    "response_id bigint, station_id bigint, slot timestamp_ntz, attempt int, "
    "fetched_at timestamp_ntz, http_status int, payload string"
)

SCHEMAS = {
    "stations": "station_id bigint, station_name string, lat double, lon double",
    "observations": f"obs_id bigint, station_id bigint, ts timestamp_ntz, {MEASURE_FIELDS}",
    "incoming_records": (
        f"record_id bigint, station_id bigint, ts timestamp_ntz, {MEASURE_FIELDS}, "
        "received_at timestamp_ntz"
    ),
    "weather_responses": _RESPONSE_FIELDS,
    "pollution_responses": _RESPONSE_FIELDS,
    "hourly_feed": (
        "reading_id bigint, station_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
        "provider_aqi int, components struct<pm2_5: double, pm10: double>"
    ),
    "archive_files": "file_id bigint, station_id bigint, file_name string, csv_text string",
    "published_forecasts": (
        "line_id bigint, station_id bigint, issued_at timestamp_ntz, forecast_date string, "
        "day_name string, aqi_min int, aqi_max int, temperature int, humidity int, wind_speed int"
    ),
    "prediction_log": (
        "pred_id bigint, station_id bigint, ts timestamp_ntz, family string, config_no int, "
        "data_split string, actual double, predicted double"
    ),
    "aqi_breakpoints": (
        "band_id bigint, pollutant string, c_lo double, c_hi double, i_lo double, i_hi double"
    ),
    "health_advice": "health_status string, upper_aqi double, recommendations array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to embed them in the query plan."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
