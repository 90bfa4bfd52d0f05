"""Broadcast and repartitioning heuristics based on a table's size on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.session import BROADCAST_BYTES

# Minimum bytes to justify a task for expensive work, and the size at which Spark splits input itself.
_MIN_TASK_BYTES = 64 * 2**10
_SPLIT_BYTES = 32 * 2**20


def get_size_in_bytes(table: DataFrame) -> int:
    """Return the on-disk size of a freshly read table, using Spark's file listing statistics."""
    return int(table._jdf.queryExecution().analyzed().stats().sizeInBytes())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed table if its size is within the broadcast limit.

    Broadcasting avoids shuffling the rows of hot keys. Larger tables use a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    is_small = get_size_in_bytes(table) <= BROADCAST_BYTES.of(table.sparkSession)
    return F.broadcast(table) if is_small else table


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a table that is too small to use all cores, ahead of expensive per-row work."""
    size = get_size_in_bytes(table)
    cores = table.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, size // _MIN_TASK_BYTES)
    return (
        table.repartition(num_tasks)
        if num_tasks > 1 and size < cores * _SPLIT_BYTES
        else table
    )
