"""Run streaming queries over landing directories, and replay stored tables into them.

In production, producers write Parquet files to a job's landing directories and the job runs on a
schedule; each run processes the new files and stops. A replay backfills a new job by feeding it
a stored table the same way, unchanged and in order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hazeline.operators.running import with_slice_number
from hazeline.session import REPLAY_BATCH_ROWS, STREAM_BATCH_BYTES
from hazeline.sources.folders import (
    create_file,
    exists,
    list_names,
    make_folder,
    move,
    read_json,
    write_json,
)
from hazeline.sources.tables import SCHEMAS, read_table
from hazeline.sources.versioned import VersionedFolder
from hazeline.sources.workspace import Workspace

# A replay splits a table into at least this many chunks and restarts the query for each.
NUM_REPLAY_CHUNKS = 2
# Stored alongside the chunks: the table row counts and a replay completion marker.
_SIZES, _REPLAYED = "_sizes.json", "_replayed"

# State never expires because rows may arrive arbitrarily late; RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that the session has not already set."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob:
    """A streaming job with its landing directories, checkpoint and output in ``streams/<name>``."""

    def __init__(self, workspace: Workspace, name: str):
        self.spark = workspace.spark
        self.root = workspace.path("streams", name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def source(self, table: str, *, limited: bool = True) -> DataFrame:
        """Read the landing directory for ``table`` as a stream with its declared schema.

        If ``limited``, a backlog is processed in size-limited micro-batches, oldest files first.
        """
        landing_dir = self.path("landing", table)
        make_folder(self.spark, landing_dir)
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if limited:
            reader = reader.option(
                "maxBytesPerTrigger", STREAM_BATCH_BYTES.of(self.spark)
            )
        return reader.parquet(landing_dir, recursiveFileLookup=True)

    def catch_up(self, writer: DataStreamWriter) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        writer = writer.option("checkpointLocation", self.path("checkpoint"))
        with _use_state_store_settings(self.spark):
            query = writer.trigger(availableNow=True).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def replay(
        self,
        data_dir: str,
        sort_keys: Mapping[str, Column],
        build_writer: Callable[..., DataStreamWriter],
        instalments: int = NUM_REPLAY_CHUNKS,
    ) -> None:
        """Replay each table in chunks by ascending numeric sort key, running the query after each.

        ``build_writer`` receives one stream per table in ``sort_keys``. A rerun resumes where the
        last replay stopped. It rejects tables that have grown since, because their new rows would
        be skipped.
        """
        staged_dir = self._stage(data_dir, sort_keys, instalments)
        # Files within a chunk are unordered, so each chunk must be a single micro-batch.
        is_replayed = exists(self.spark, f"{staged_dir}/{_REPLAYED}")
        writer = build_writer(
            *(self.source(table, limited=is_replayed) for table in sort_keys)
        )
        pending_chunks: dict[int, list[str]] = {}
        for table in sort_keys:
            for name in list_names(self.spark, f"{staged_dir}/{table}"):
                if name.startswith("instalment="):
                    pending_chunks.setdefault(int(name.partition("=")[2]), []).append(
                        table
                    )
        for chunk_id in sorted(pending_chunks):
            for table in pending_chunks[chunk_id]:
                target_dir = self.path("landing", table, f"instalment-{chunk_id}")
                move(
                    self.spark,
                    f"{staged_dir}/{table}/instalment={chunk_id}",
                    target_dir,
                )
            self.catch_up(writer)
        if not pending_chunks:
            self.catch_up(writer)
        if not is_replayed:
            create_file(self.spark, f"{staged_dir}/{_REPLAYED}")

    def _stage(
        self, data_dir: str, sort_keys: Mapping[str, Column], instalments: int
    ) -> str:
        """Split the tables into chunks unless already staged, and return the staging directory."""
        staging = VersionedFolder(self.spark, self.path("staging"))
        row_counts = {
            table: read_table(self.spark, data_dir, table).count()
            for table in sort_keys
        }
        if not staging.exists():
            with staging.commit(full=True) as commit_dir:
                for table, sort_key in sort_keys.items():
                    df, n_rows = (
                        read_table(self.spark, data_dir, table),
                        row_counts[table],
                    )
                    n_chunks = max(
                        instalments,
                        math.ceil(n_rows / REPLAY_BATCH_ROWS.of(self.spark)),
                    )
                    chunked_df = with_slice_number(
                        df, n_rows, sort_key, n_chunks, "instalment"
                    )
                    chunked_df.write.partitionBy("instalment").parquet(
                        f"{commit_dir}/{table}"
                    )
                write_json(self.spark, f"{commit_dir}/{_SIZES}", row_counts)
        staged_dir = staging.commits()[-1].path
        if (
            staged_counts := read_json(self.spark, f"{staged_dir}/{_SIZES}")
        ) != row_counts:
            raise ValueError(
                f"this stream has replayed {staged_counts} rows, but the tables now have {row_counts}; "
                f"land new rows under {self.path('landing')}, or replay into a new working folder"
            )
        return staged_dir
