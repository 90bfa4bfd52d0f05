"""Recent readings and rolling means per station, over a three-day window by default."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, STATION_COL
from hazeline.functions.clock import (
    RECENT_WINDOW_MICROS,
    epoch_micros,
    floor_div,
    shift,
)
from hazeline.functions.numeric import finite
from hazeline.operators.dedup import top_rows
from hazeline.operators.running import SUM, Ordering
from hazeline.operators.stations import StationOps

RECENT_READINGS = 3


def filter_recent_readings(
    readings: DataFrame, stations: StationOps, window_micros: int = RECENT_WINDOW_MICROS
) -> DataFrame:
    """Keep readings less than ``window_micros`` older than their station's latest reading."""
    with_latest_ts = stations.with_totals(readings, {"_latest": F.max("ts")})
    return with_latest_ts.filter(F.col("ts") > shift("_latest", -window_micros)).drop(
        "_latest"
    )


def get_latest_readings(readings: DataFrame, count: int = RECENT_READINGS) -> DataFrame:
    """Return each station's latest ``count`` readings, ranked by ``place`` (1 is the latest)."""
    return top_rows(readings, [STATION_COL], [F.desc("ts")], count)


def compute_rolling_means(
    readings: DataFrame,
    stations: StationOps,
    columns: Sequence[str],
    window_micros: int = RECENT_WINDOW_MICROS,
) -> DataFrame:
    """Compute the row count and means of finite values in (ts - window_micros, ts] per reading.

    A sliding frame would re-aggregate the whole window for each row, which is quadratic in a dense
    series. Instead, time is bucketed into window-sized blocks, so each window covers a prefix of
    the current block and a suffix of the previous one. Each reading is copied one window length
    ahead into the next block, and two running sums give the prefix and suffix totals. Nothing is
    subtracted, so a spike causes no rounding error once it has left the window.
    """
    event_time = F.col("at")
    is_original = F.col("is_own")
    events = (
        readings.select(*KEY_COLS, *(finite(name).alias(name) for name in columns))
        .withColumn("at", epoch_micros("ts"))
        .withColumn("is_own", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn(
            "at", F.when(is_original, event_time).otherwise(event_time + window_micros)
        )
        .withColumn("block", floor_div(event_time, window_micros))
    )
    terms = {"rows": F.lit(1)}
    for name in columns:
        terms[f"sum_{name}"] = F.coalesce(name, F.lit(0.0))
        terms[f"count_{name}"] = F.col(name).isNotNull().cast("int")

    ordering = Ordering([STATION_COL, "block"], [event_time, is_original], event_time)
    current_block_terms = {
        f"own_{name}": F.when(is_original, term) for name, term in terms.items()
    }
    previous_block_terms = {
        f"echo_{name}": F.when(~is_original, term) for name, term in terms.items()
    }
    events = stations.running(events, ordering, SUM, current_block_terms)
    events = stations.running(
        events, replace(ordering, descending=True), SUM, previous_block_terms
    )

    def window_total(name: str) -> Column:
        return F.col(f"echo_{name}") + F.col(f"own_{name}") + terms[name]

    return events.filter(is_original).select(
        *KEY_COLS,
        window_total("rows").alias("n_readings"),
        *(
            F.try_divide(window_total(f"sum_{n}"), window_total(f"count_{n}")).alias(
                f"mean_{n}"
            )
            for n in columns
        ),
    )
