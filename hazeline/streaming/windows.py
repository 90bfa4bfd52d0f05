"""Windowed aggregations over live data.

There is no watermark, so late rows are never dropped. Rows are deduplicated against previously
seen keys, and their aggregates are merged into the stored summary. Each micro-batch reads and
writes only the months that its rows fall into.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazeline.columns import KEY_COLS, STATION_COL, WEATHER_COLS
from hazeline.functions.aqi import air_quality_index
from hazeline.functions.clock import (
    RECENT_WINDOW_MICROS,
    MICROS_PER_SLOT,
    epoch_micros,
    from_epoch_micros,
    period_number,
    period_start,
    shift,
)
from hazeline.functions.numeric import finite
from hazeline.operators.cleaning import flatten_feed
from hazeline.operators.dedup import keep_first, filter_new_keys
from hazeline.sources.folders import materialize, short_lived_tables
from hazeline.sources.monthly import MonthlyAggregates, get_distinct_months
from hazeline.sources.workspace import Workspace
from hazeline.streaming.replay import StreamJob
from hazeline.streaming.state import deduplicate_by_reading_id

WINDOW_KEY = (STATION_COL, "window_start")
_WINDOW_FIELDS = "station_id bigint, window_start timestamp_ntz, n_readings bigint"
SUMMARY_SCHEMA = f"{_WINDOW_FIELDS}, sum_aqi double, min_aqi double, max_aqi double"
SUMS_SCHEMA = ", ".join(
    [
        _WINDOW_FIELDS,
        *(f"sum_{col_name} double, n_{col_name} bigint" for col_name in WEATHER_COLS),
    ]
)
SEEN_SCHEMA = "station_id bigint, ts timestamp_ntz, min_obs_id bigint"


def summary_writer(summary: MonthlyAggregates, feed: DataFrame) -> DataStreamWriter:
    """Merge deduplicated readings into the AQI summary for each station and five-hour window."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_stats_df = batch_df.groupBy(*WINDOW_KEY).agg(
            F.count("*").alias("n_readings"),
            F.sum("aqi").alias("sum_aqi"),
            F.min("aqi").alias("min_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
        summary.upsert(window_stats_df, batch_id)

    aqi_df = flatten_feed(feed.filter("ts IS NOT NULL")).select(
        "reading_id",
        STATION_COL,
        period_start("ts", MICROS_PER_SLOT).alias("window_start"),
        air_quality_index().alias("aqi"),
    )
    return deduplicate_by_reading_id(aqi_df).writeStream.foreachBatch(process_batch)


def stream_five_hour_summary(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute the reading count and mean/min/max AQI per station and five-hour tumbling window."""
    job = StreamJob(Workspace(spark, work_dir), "five_hour_summary")
    summary = MonthlyAggregates(spark, job.path("summary"), SUMMARY_SCHEMA, WINDOW_KEY)
    sort_keys = {"hourly_feed": epoch_micros("received_at")}
    job.replay(data_dir, sort_keys, partial(summary_writer, summary))
    return summary.read().select(
        *WINDOW_KEY,
        shift("window_start", MICROS_PER_SLOT).alias("window_end"),
        "n_readings",
        (F.col("sum_aqi") / F.col("n_readings")).alias("mean_aqi"),
        "min_aqi",
        "max_aqi",
    )


def compute_window_sums(readings_df: DataFrame) -> DataFrame:
    """Compute weather counts and sums for each three-day sliding window that contains a reading.

    Readings that share the same windows are pre-aggregated into panes, reducing even a skewed
    station to two rows per five hours. Panes are repartitioned before being exploded into their
    14 or 15 windows, so the exploded rows are never shuffled.
    """
    agg_exprs = [F.count("*").alias("n_readings")]
    for name in WEATHER_COLS:
        value = finite(name)
        agg_exprs += [
            F.sum(value).alias(f"sum_{name}"),
            F.count(value).alias(f"n_{name}"),
        ]
    panes_df = readings_df.groupBy(
        STATION_COL,
        (period_number(shift("ts", -RECENT_WINDOW_MICROS), MICROS_PER_SLOT) + 1).alias(
            "first"
        ),
        period_number("ts", MICROS_PER_SLOT).alias("last"),
    ).agg(*agg_exprs)
    return (
        panes_df.repartition(STATION_COL)
        .withColumn("window", F.explode(F.sequence("first", "last")))
        .groupBy(STATION_COL, "window")
        .agg(
            from_epoch_micros(F.col("window") * MICROS_PER_SLOT).alias("window_start"),
            *(F.sum(name).alias(name) for name in panes_df.columns[3:]),
        )
        .drop("window")
    )


def sliding_writer(
    sums: MonthlyAggregates, seen: MonthlyAggregates, observations: DataFrame
) -> DataStreamWriter:
    """Merge the first row per station and timestamp into the sums of all its windows.

    ``seen`` stores the processed keys. A retried batch reads its version from before that batch.
    """

    @short_lived_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(keep_first(batch_df, KEY_COLS, "obs_id"))
        seen_keys_df = seen.unmerged(
            get_distinct_months(deduped_df, "ts"), before=batch_id
        )
        new_df = materialize(filter_new_keys(deduped_df, seen_keys_df))
        sums.upsert(compute_window_sums(new_df), batch_id)
        seen.upsert(
            new_df.select(*KEY_COLS, F.col("obs_id").alias("min_obs_id")), batch_id
        )

    timestamped_df = observations.filter("ts IS NOT NULL").select(
        *KEY_COLS, "obs_id", *WEATHER_COLS
    )
    return timestamped_df.writeStream.foreachBatch(process_batch)


def stream_sliding_means(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute each station's weather means over three-day windows that slide every five hours."""
    job = StreamJob(Workspace(spark, work_dir), "sliding_means")
    sums = MonthlyAggregates(spark, job.path("sums"), SUMS_SCHEMA, WINDOW_KEY)
    seen = MonthlyAggregates(spark, job.path("seen"), SEEN_SCHEMA, KEY_COLS)
    job.replay(
        data_dir, {"observations": F.col("obs_id")}, partial(sliding_writer, sums, seen)
    )
    return sums.read().select(
        *WINDOW_KEY,
        shift("window_start", RECENT_WINDOW_MICROS).alias("window_end"),
        "n_readings",
        *(
            F.try_divide(f"sum_{name}", f"n_{name}").alias(f"mean_{name}")
            for name in WEATHER_COLS
        ),
    )
