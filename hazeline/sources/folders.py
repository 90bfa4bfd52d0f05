"""Helpers for the cluster's shared file system and for materializing intermediate tables."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_lock = threading.Lock()
_scoped_temp_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "short_lived"
)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder inside the one that ``spark.checkpoint.dir`` names.

    It is made on first use and goes when the application ends. Only a single-machine session may
    leave the setting unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    with _scratch_lock:
        key = sc.applicationId, shared_dir
        if key not in _scratch_roots:
            parent = (shared_dir or f"file:{tempfile.gettempdir()}").rstrip("/")
            _scratch_roots[key] = f"{parent}/hazeline-{uuid.uuid4().hex}"
            fs, hadoop_path = _resolve_hadoop_path(spark, _scratch_roots[key])
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
        return _scratch_roots[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory, valid until the application exits."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **options: Any) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back.

    This truncates the lineage, survives executor loss and gives Spark the table's size.
    ``options`` are passed to the ``DataFrameWriter``.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.options(**options).parquet(path)
    _scoped_temp_folders.get([]).append((df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables written by :func:`materialize` inside the block, once it succeeds.

    Use this when all results are persisted elsewhere, such as in a streaming micro-batch.
    """
    temp_tables = []
    token = _scoped_temp_folders.set(temp_tables)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
    for spark, path in temp_tables:
        _remove_owned_folder(spark, path)


def _remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this module during the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path under ``parent`` for output to be moved into place; delete it on exit."""
    staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        _remove_owned_folder(spark, staging_path)


class IterationCheckpoint:
    """Loop state, checkpointed as a cached table that each iteration replaces."""

    def __init__(self) -> None:
        self._current: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> IterationCheckpoint:
        return self

    def __exit__(self, *_: object) -> None:
        self._drop()

    def write(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` as in :func:`materialize`, then delete the previous checkpoint."""
        path = new_scratch_path(df.sparkSession, "state")
        df.write.parquet(path)
        self._drop()
        cached_df = df.sparkSession.read.schema(df.schema).parquet(path).persist()
        self._current.append((cached_df, path))
        return cached_df

    def _drop(self) -> None:
        while self._current:
            cached_df, path = self._current.pop()
            _remove_owned_folder(cached_df.unpersist().sparkSession, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if ``target`` already exists."""
    fs, destination = _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], destination
    ):
        raise OSError(f"could not move {source} to {target}")


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document to a new file."""
    create_file(spark, path, json.dumps(document).encode())


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by :func:`write_json`."""
    return json.loads(read_file(spark, path))
