"""Deduplicate streams by key using built-in stateful operators.

``dropDuplicates`` stores only keys in state, but keeps an arbitrary row among duplicates in the
same micro-batch. When those rows can differ, an aggregation selects the right one, but in update
mode it re-emits the key for every duplicate. Tracking batch timestamps identifies the first
emission. The batch timestamp is checkpointed, so a batch retried after a failure emits the same
rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH_TIME = "batch_time"


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the start time of the micro-batch that reads each row."""
    return stream_df.withColumn(BATCH_TIME, F.current_timestamp())


def single_batch_time(batch_time: Column) -> Column:
    """Aggregate a group to its batch timestamp, or null if its rows span multiple batches."""
    return F.when(F.min(batch_time) == F.max(batch_time), F.min(batch_time))


def is_current_batch(col_name: str) -> Column:
    """Check whether a :func:`single_batch_time` column matches the current micro-batch."""
    return F.col(col_name) == F.current_timestamp()


def deduplicate_by_reading_id(feed_df: DataFrame) -> DataFrame:
    """Deduplicate on ``reading_id``. Redeliveries are identical, so state only needs the IDs."""
    return feed_df.dropDuplicates(["reading_id"])


def for_each_update(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], Any]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch's updated aggregate rows and its batch ID."""
    return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
