"""Skew detection and skew-aware joins for stations that are too large for one task."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.columns import STATION_COL
from hazeline.session import GROUP_ROWS, TASK_ROWS

# Maximum number of skewed station ids to list, which bounds the size of their broadcasts.
MAX_LISTED = 4_096


def repartition_by_size(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows``.

    Spark only coalesces the session's fixed number of shuffle partitions, based on compressed
    size. That default is used while there is less than one task's worth of rows per core.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / TASK_ROWS.of(spark))
    n_cores = spark.sparkContext.defaultParallelism
    if n_tasks <= min(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return df.repartition(*keys)
    return df.repartition(math.ceil(n_tasks / n_cores) * n_cores, *keys)


@dataclass(frozen=True)
class SkewedStations:
    """The largest of the stations that have too many rows for one task.

    ``is_complete`` is true if ``ids`` lists every skewed station. Otherwise, any unlisted station
    still has less than 1/``MAX_LISTED`` of the rows. ``other_rows`` is the total row count of the
    non-skewed stations.
    """

    ids: tuple[int, ...]
    is_complete: bool
    other_rows: int

    @classmethod
    def find(cls, rows: DataFrame) -> SkewedStations:
        """Detect skewed stations by row count, reading only the station column."""
        is_skewed = F.col("count") > GROUP_ROWS.of(rows.sparkSession)
        row_counts = (
            rows.groupBy(STATION_COL)
            .count()
            .groupBy(
                is_skewed.alias("is_busy"),
                F.when(is_skewed, F.col(STATION_COL)).alias(STATION_COL),
            )
            .agg(F.sum("count").alias("size"))
            .orderBy("is_busy", F.desc("size"), STATION_COL)
            .take(MAX_LISTED + 2)
        )
        skewed_ids = [row[STATION_COL] for row in row_counts if row["is_busy"]]
        n_other_rows = sum(row["size"] for row in row_counts if not row["is_busy"])
        return cls(
            tuple(skewed_ids[:MAX_LISTED]), len(skewed_ids) <= MAX_LISTED, n_other_rows
        )

    @property
    def is_listed(self) -> Column:
        return F.col(STATION_COL).isin(*self.ids)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to ``lookup``, which has at most one row per station.

        Listed stations use a broadcast join to avoid shuffling their rows. The remaining rows are
        evenly distributed, so Spark chooses their join strategy by size.
        """
        if not self.ids:
            return rows.join(lookup, STATION_COL, how)
        is_listed = self.is_listed
        skewed_joined = rows.filter(is_listed).join(
            F.broadcast(lookup.filter(is_listed)), STATION_COL, how
        )
        return (
            rows.filter(~is_listed)
            .join(lookup.filter(~is_listed), STATION_COL, how)
            .unionByName(skewed_joined)
        )
