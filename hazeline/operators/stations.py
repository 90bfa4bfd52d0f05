"""Skew-aware per-station operations.

A job is written once against :class:`StationOps`, and :func:`apply_per_station` runs it with two
strategies. Stations known to be small are shuffled once by station, and every later window and
aggregate reuses that partitioning. Skewed stations are spread across tasks: their series are
split into time slices, and their statistics are built from partial aggregates and joined back.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, STATION_COL
from hazeline.functions.clock import epoch_micros
from hazeline.functions.numeric import finite
from hazeline.operators.cleaning import alias_columns, nans_to_nulls
from hazeline.operators.dedup import keep_first
from hazeline.operators.quantiles import (
    QUARTILES,
    count_values,
    exact_quartiles,
    quartiles_from_counts,
    quartiles_column_name,
    quartiles_from_sorted,
)
from hazeline.operators.running import (
    LAST_NON_NULL,
    SUM,
    RunningAggregate,
    Ordering,
    running,
    with_sliced_running_aggregates,
)
from hazeline.operators.skew import SkewedStations, repartition_by_size
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

# Maximum number of station ids to push down to a scan for file skipping.
MAX_PUSHDOWN_STATIONS = 4_096


def _time_order(descending: bool = False) -> Ordering:
    return Ordering([STATION_COL], [F.col("ts")], epoch_micros("ts"), descending)


class StationOps(ABC):
    """Per-station operations. Time-ordered operations require one row per station and ``ts``."""

    @abstractmethod
    def running(
        self,
        df: DataFrame,
        ordering: Ordering,
        aggregate: RunningAggregate,
        values: Mapping[str, Column],
    ) -> DataFrame:
        """Add running aggregates over groups that each belong to a single station."""

    @abstractmethod
    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add station-level aggregates to each row."""

    @abstractmethod
    def with_quartiles(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the exact station-level quartiles of each column's finite values to each row."""

    @abstractmethod
    def quartiles_so_far(
        self, df: DataFrame, step_col: str, last_step: int, columns: Sequence[str]
    ) -> DataFrame:
        """Compute exact expanding-window quartiles per station and step, through ``last_step``.

        Steps are integers no greater than ``last_step``. A window with no finite values may
        produce no row.
        """

    @abstractmethod
    def by_key(self, df: DataFrame) -> DataFrame:
        """Ensure that rows with the same station and timestamp are in the same partition."""

    def with_latest(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add the last non-null value of each expression over the station's preceding rows."""
        return self.running(df, _time_order(), LAST_NON_NULL, values)

    def with_previous(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the station's previous value (lag) of ``column``, which must not contain nulls."""
        return self.with_latest(df, {output_col: F.col(column)})

    def with_next(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the station's next value (lead) of ``column``, which must not contain nulls."""
        return self.running(
            df, _time_order(descending=True), LAST_NON_NULL, {output_col: F.col(column)}
        )

    def with_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number per station, ordered by time."""
        counted = self.running(df, _time_order(), SUM, {output_col: F.lit(1)})
        return counted.withColumn(output_col, F.col(output_col) + 1)


class _SinglePartitionStationOps(StationOps):
    """Operations for stations known to be small, each held in a single partition."""

    def running(self, df, ordering, aggregate, values):
        return running(df, ordering, aggregate, values)

    def by_key(self, df):
        return df

    def with_next(self, df, column, output_col):
        # Use lead() in ascending order to avoid a second sort.
        window = Window.partitionBy(STATION_COL).orderBy("ts")
        return df.withColumn(output_col, F.lead(column).over(window))

    def with_totals(self, df, aggregates):
        # Match the ordering of the running windows so that they all share one sort.
        window = Window.partitionBy(STATION_COL).orderBy("ts")
        window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    def with_quartiles(self, df, columns):
        return self.with_totals(df, self._quartiles(columns))

    def quartiles_so_far(self, df, step_col, last_step, columns):
        window = Window.partitionBy(STATION_COL).orderBy(step_col)
        step_values = {name: F.collect_list(finite(name)) for name in columns}
        cumulative_values = {
            n: F.sort_array(F.flatten(F.collect_list(n).over(window))) for n in columns
        }
        quartiles = {
            quartiles_column_name(name): quartiles_from_sorted(F.col(name))
            for name in columns
        }
        return (
            df.groupBy(STATION_COL, step_col)
            .agg(*alias_columns(step_values))
            .withColumns(
                {
                    **cumulative_values,
                    "_until": F.lead(step_col, default=last_step + 1).over(window) - 1,
                }
            )
            .select(STATION_COL, step_col, "_until", *alias_columns(quartiles))
            .withColumn(step_col, F.explode(F.sequence(step_col, "_until")))
            .drop("_until")
        )

    @staticmethod
    def _quartiles(columns: Sequence[str]) -> dict[str, Column]:
        probabilities = F.lit(list(QUARTILES.values()))
        return {
            quartiles_column_name(name): F.percentile(finite(name), probabilities)
            for name in columns
        }


class _SlicedStationOps(StationOps):
    """Operations for stations of any size. Statistics are materialized, sized and joined back."""

    def running(self, df, ordering, aggregate, values):
        return with_sliced_running_aggregates(df, ordering, aggregate, values)

    def by_key(self, df):
        return repartition_by_size(df, df.count(), *KEY_COLS)

    def with_totals(self, df, aggregates):
        return self._attach(
            df, lambda rows: rows.groupBy(STATION_COL).agg(*alias_columns(aggregates))
        )

    def with_quartiles(self, df, columns):
        return self._attach(
            df, lambda rows: exact_quartiles(rows, [STATION_COL], columns)
        )

    def quartiles_so_far(self, df, step_col, last_step, columns):
        keys = [STATION_COL, step_col]
        counts = (
            count_values(df, keys, columns)
            .withColumn(step_col, F.explode(F.sequence(step_col, F.lit(last_step))))
            .groupBy(*keys, "_column", "_x")
            .agg(F.sum("_count").alias("_count"))
        )
        return quartiles_from_counts(counts, keys, columns)

    @staticmethod
    def _attach(
        df: DataFrame, compute_stats: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        materialized = materialize(df)
        return materialized.join(
            broadcast_if_small(materialize(compute_stats(materialized))),
            STATION_COL,
            "left",
        )


StationJob = Callable[[DataFrame, StationOps], DataFrame]


def apply_per_station(
    df: DataFrame, job: StationJob, skewed: SkewedStations | None = None
) -> DataFrame:
    """Run ``job`` separately on small and skewed stations, and union the results.

    ``job`` must process each station independently. Pass ``skewed`` if it was already computed
    from ``df`` or a superset of it.
    """
    skewed = skewed or SkewedStations.find(df)
    if not skewed.ids:
        return job(
            repartition_by_size(df, skewed.other_rows, STATION_COL),
            _SinglePartitionStationOps(),
        )
    skewed_result = job(df.filter(skewed.is_listed), _SlicedStationOps())
    remaining = df.filter(~skewed.is_listed)
    if skewed.is_complete:
        partitioned = repartition_by_size(remaining, skewed.other_rows, STATION_COL)
        return job(partitioned, _SinglePartitionStationOps()).unionByName(skewed_result)
    return job(remaining, _SlicedStationOps()).unionByName(skewed_result)


def filter_affected_stations(df: DataFrame, records: DataFrame) -> DataFrame:
    """Filter ``df`` to the stations in ``records``, using predicate pushdown if there are few."""
    affected_stations = materialize(records.select(STATION_COL).distinct())
    station_ids = [
        station for (station,) in affected_stations.take(MAX_PUSHDOWN_STATIONS + 1)
    ]
    if len(station_ids) <= MAX_PUSHDOWN_STATIONS:
        return df.filter(
            F.expr(f"{STATION_COL} IN ({', '.join(map(str, station_ids)) or 'NULL'})")
        )
    return df.join(broadcast_if_small(affected_stations), STATION_COL, "left_semi")


def apply_per_affected_station(
    df: DataFrame, records: DataFrame, job: StationJob
) -> DataFrame:
    """Run a per-station job on all rows of ``df`` whose station has new ``records``.

    The station's full history is needed because a late-arriving record changes the following row
    and can shift the IQR bounds.
    """
    return apply_per_station(filter_affected_stations(df, records), job)


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the first-written observation per station and non-null ``ts``; convert NaN to null."""
    return nans_to_nulls(
        keep_first(observations.filter("ts IS NOT NULL"), KEY_COLS, "obs_id")
    )


def apply_to_readings(observations: DataFrame, job: StationJob) -> DataFrame:
    """Deduplicate raw observations and run a per-station job on the resulting readings."""
    return apply_per_station(
        observations,
        lambda df, stations: job(
            deduplicate_observations(stations.by_key(df)), stations
        ),
    )
