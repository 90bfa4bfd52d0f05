"""Forecast CSV files published for the dashboard."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import STATION_COL
from hazeline.functions.clock import (
    EPOCH,
    epoch_micros,
    timestamp_ntz_lit,
    parse_timestamp,
)
from hazeline.sources.folders import materialize
from hazeline.sources.published import PublishedCsv
from hazeline.sources.tables import SCHEMAS, create_local_dataframe

# The forecast columns that follow station_id, in file order.
LINE_FIELDS = {
    "forecast_date": "timestamp_ntz",
    "day_name": "string",
    "aqi_min": "int",
    "aqi_max": "int",
    "temperature": "int",
    "humidity": "int",
    "wind_speed": "int",
}
FORECAST_SCHEMA = "station_id bigint, " + ", ".join(map(" ".join, LINE_FIELDS.items()))


class ForecastFiles(PublishedCsv):
    """The current forecast, which can be replaced in full or upserted by station."""

    def __init__(self, spark: SparkSession, path: str, archive: str):
        super().__init__(spark, path, archive, FORECAST_SCHEMA)

    def upsert(self, df: DataFrame) -> None:
        """Replace the forecasts for the stations in ``df``, leaving other stations unchanged."""
        self.resume()
        df = materialize(df)
        self.replace(self.read().join(df, STATION_COL, "left_anti").unionByName(df))

    def lines(self) -> DataFrame:
        """Read the forecast permissively into the ``published_forecasts`` schema.

        A missing forecast or file yields no rows, and malformed fields become null. There is no
        fallback to an earlier version. ``line_id`` orders the rows by forecast date.
        """
        if not self.exists():
            return create_local_dataframe(
                self.spark, [], SCHEMAS["published_forecasts"]
            )
        reader = self.spark.read.options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        raw_df = reader.csv(
            self.path, self.schema.replace("timestamp_ntz", "string"), header=True
        )
        line_id = F.coalesce(
            epoch_micros(parse_timestamp("forecast_date", fraction=True)), F.lit(0)
        )
        return raw_df.withColumns(
            {"line_id": line_id, "issued_at": timestamp_ntz_lit(EPOCH)}
        )


def validate_lines(df: DataFrame) -> DataFrame:
    """Parse ``forecast_date`` and add ``is_readable``, true when no forecast field is null."""
    parsed_df = df.withColumn(
        "forecast_date", parse_timestamp("forecast_date", fraction=True)
    )
    all_non_null = reduce(
        operator.and_, (F.col(name).isNotNull() for name in LINE_FIELDS)
    )
    return parsed_df.withColumn("is_readable", all_non_null)
