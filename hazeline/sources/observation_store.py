"""Persistent observation history, unique by station and timestamp. Existing rows take precedence."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, MEASURE_COLS, STATION_COL
from hazeline.functions.clock import timestamp_ntz_lit
from hazeline.operators.cleaning import nans_to_nulls
from hazeline.operators.dedup import keep_first, top_rows, filter_new_keys
from hazeline.sources.folders import materialize, short_lived_tables
from hazeline.sources.monthly import MonthlyTable, get_distinct_months
from hazeline.sources.tables import MEASURE_FIELDS
from hazeline.sources.versioned import Table

# Row origins: the initial load, the queue, the backlog collector or a CSV archive.
STORED = "stored"
INCOMING = "incoming"
COLLECTED = "collected"
ARCHIVED = "archived"

_SCHEMA = (
    f"origin string, source_id bigint, station_id bigint, ts timestamp_ntz, {MEASURE_FIELDS}, "
    "added_at timestamp_ntz, commit_no int"
)
_STATION_ENDPOINTS_SCHEMA = "station_id bigint, ts timestamp_ntz, n_readings bigint"


class _StationClusteredTable(MonthlyTable):
    def _arranged(self, df: DataFrame, month_col: str) -> DataFrame:
        # Range partitioning gives few, evenly sized files whose stats allow data skipping by station.
        partitioned_df = df.repartitionByRange(month_col, *KEY_COLS)
        deduped_df = top_rows(
            partitioned_df, [month_col, *KEY_COLS], [F.asc_nulls_last("source_id")], 1
        )
        return deduped_df.select(df.columns).sortWithinPartitions(month_col, *KEY_COLS)


def is_added_since(commit_no: int) -> Column:
    """Return a predicate for rows committed after ``commit_no``, excluding the initial load."""
    return (F.col("commit_no") > commit_no) & (F.col("origin") != STORED)


class ObservationStore:
    """An append-only observation table. Inserts write only new rows and never rewrite history.

    A null ``ts`` counts as one key per station. The table is partitioned by month, so the check
    for existing keys reads only the affected partitions. Each row records the commit that added
    it, and downstream datasets track the last commit they processed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = _StationClusteredTable(spark, path, _SCHEMA)
        self.saved_ends = Table(spark, f"{path}/ends", _STATION_ENDPOINTS_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def readings(self) -> DataFrame:
        """Return the rows with a non-null timestamp."""
        return self.read().filter("ts IS NOT NULL")

    def added_since(self, commit_no: int) -> DataFrame:
        """Return readings committed after ``commit_no``, excluding the initial load even for 0."""
        return (
            self._after(commit_no)
            .filter(is_added_since(commit_no))
            .filter("ts IS NOT NULL")
        )

    def _after(self, commit_no: int) -> DataFrame:
        return self.table.scan(
            [c for c in self.table.commits() if c.number > commit_no]
        )

    def series_ends(self) -> DataFrame:
        """Return each station's latest ``ts`` and ``n_readings`` from the snapshot and newer rows."""
        new_df = self._after(self.saved_ends.last_commit()).selectExpr(
            *KEY_COLS, "int(ts IS NOT NULL)"
        )
        by_station = self.saved_ends.read().union(new_df).groupBy(STATION_COL)
        return by_station.agg(
            F.max("ts").alias("ts"), F.sum("n_readings").alias("n_readings")
        )

    def save_series_ends(self) -> None:
        """Save a snapshot of :meth:`series_ends`, unless the existing one is up to date."""
        if self.saved_ends.last_commit() < self.table.last_commit():
            self.saved_ends.replace(self.series_ends(), self.table.last_commit())

    def create_from(self, observations_df: DataFrame) -> None:
        """Initialize the store with historical observations. It must not exist yet."""
        # Keys are deduplicated on write, reusing the shuffle that the write already requires.
        self.table.append(self._as_rows(observations_df, STORED, "obs_id", None))

    @short_lived_tables()
    def add(
        self,
        df: DataFrame,
        origin: str,
        id_column: str,
        added_at: datetime | None = None,
    ) -> DataFrame:
        """Append the first record by ``id_column`` for each new key, and return the inserted rows.

        This is idempotent, so an interrupted run can safely be retried.
        """
        deduped_df = keep_first(
            df.select(id_column, *KEY_COLS, *MEASURE_COLS), KEY_COLS, id_column
        )
        candidates_df = materialize(
            self._as_rows(deduped_df, origin, id_column, added_at)
        )
        existing_df = self.table.in_months(
            get_distinct_months(candidates_df, "ts")
        ).read()
        new_df = filter_new_keys(candidates_df, existing_df).persist()
        try:
            return self.table.append(new_df) if new_df.count() else self.read().limit(0)
        finally:
            new_df.unpersist()

    def _as_rows(
        self, df: DataFrame, origin: str, id_column: str, added_at: datetime | None
    ) -> DataFrame:
        added_ts = (
            timestamp_ntz_lit(added_at)
            if added_at
            else F.lit(None).cast("timestamp_ntz")
        )
        return nans_to_nulls(df.select(id_column, *KEY_COLS, *MEASURE_COLS)).select(
            F.lit(origin).alias("origin"),
            F.col(id_column).alias("source_id"),
            *KEY_COLS,
            *MEASURE_COLS,
            added_ts.alias("added_at"),
            F.lit(self.table.last_commit() + 1).alias("commit_no"),
        )


def as_observations(stored_df: DataFrame) -> DataFrame:
    """Project stored rows onto the ``observations`` schema, using ``source_id`` as ``obs_id``."""
    return stored_df.select(
        F.col("source_id").alias("obs_id"), *KEY_COLS, *MEASURE_COLS
    )
