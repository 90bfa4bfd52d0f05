"""Tables partitioned by month, so that jobs on recent data can skip older partitions."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import month_number
from hazeline.sources.folders import list_names, move, staging_folder
from hazeline.sources.versioned import AggregateTable, Table

_MONTH_COLUMN = "ts_month"


def get_distinct_months(df: DataFrame, *timestamp_cols: Column | str) -> list[int]:
    """Return the sorted distinct months across the given timestamp columns."""
    months_df = df.select(F.explode(F.array(*map(month_number, timestamp_cols))))
    return sorted(month for (month,) in months_df.distinct().collect())


class MonthlyTable(Table):
    """A table whose commits are each partitioned by the month of ``ts``."""

    _months: Sequence[int] | None = None

    def in_months(self, months: Sequence[int]) -> MonthlyTable:
        """Return a view that prunes reads to the given month partitions."""
        view = copy.copy(self)
        view._months = months
        return view

    def _arranged(self, df: DataFrame, month_col: str) -> DataFrame:
        return df

    def _write(self, rows: DataFrame, folder: str) -> None:
        df = self._arranged(
            rows.withColumn(_MONTH_COLUMN, month_number("ts")), _MONTH_COLUMN
        )
        df.write.partitionBy(_MONTH_COLUMN).parquet(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        # Spark needs this option to read multiple partitioned root directories together.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        df = reader.schema(f"{self.schema}, {_MONTH_COLUMN} int").parquet(*folders)
        if self._months is not None:
            df = df.filter(F.col(_MONTH_COLUMN).isin(self._months))
        return df.drop(_MONTH_COLUMN)


class MonthlyAggregates:
    """Streaming aggregates, stored as one :class:`AggregateTable` per month of the last key column.

    A micro-batch writes and compacts only the affected months. Months are committed sequentially,
    and retrying an interrupted batch commits the remaining ones.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key

    def _table(self, month: int | str) -> AggregateTable:
        return AggregateTable(self.spark, f"{self.path}/{month}", self.schema, self.key)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's aggregates into the stored aggregates by key."""
        with staging_folder(self.spark, self.path) as staging_path:
            df = batch_df.withColumn(_MONTH_COLUMN, month_number(self.key[-1]))
            df.write.partitionBy(_MONTH_COLUMN).parquet(staging_path)
            for name in list_names(self.spark, staging_path):
                if name.startswith(_MONTH_COLUMN):
                    table = self._table(name.partition("=")[2])
                    with table.commit(full=False, number=batch_id) as folder:
                        move(self.spark, f"{staging_path}/{name}", folder)
                    table.compact()

    def unmerged(
        self, months: Sequence[int | str], before: int | None = None
    ) -> DataFrame:
        """Read the partial aggregates for ``months``, optionally only those ``before`` a batch id."""
        commits = [
            commit for month in months for commit in self._table(month).commits(before)
        ]
        return self._table("").scan(commits)

    def read(self) -> DataFrame:
        """Return the merged aggregates, one row per key."""
        return self._table("").merged(self.unmerged(list_names(self.spark, self.path)))
