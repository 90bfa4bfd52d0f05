"""Versioned tables with atomic commits, so an interrupted write cannot corrupt them.

Each write goes to a new subdirectory and becomes visible only once an empty marker file of the
same name exists under ``_commits``. Nothing is overwritten, so this also works on object stores,
and readers never see a partial write. Each table supports one writer at a time. Superseded
subdirectories are retained for active readers; :meth:`VersionedFolder.obsolete` lists them for
cleanup.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.dedup import keep_last
from hazeline.sources.folders import create_file, list_names
from hazeline.sources.tables import create_local_dataframe

_COMMIT_NAME = re.compile(r"(\d{10})-(full|delta)-[0-9a-f]{32}")
# A keyed table is compacted once it has this many delta commits to merge on read.
MAX_DELTAS = 32


class Commit(NamedTuple):
    """A completed write. A full commit supersedes all earlier commits; a delta adds to them."""

    number: int
    is_full: bool
    path: str


class VersionedFolder:
    """A directory updated through numbered, atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the snapshot ``before`` a given commit.

        Commits are deduplicated by number, so a retried micro-batch counts only once.
        """
        matches = map(
            _COMMIT_NAME.fullmatch, list_names(self.spark, f"{self.path}/_commits")
        )
        commits = [
            Commit(int(m[1]), m[2] == "full", f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]
        by_number = {
            c.number: c for c in sorted(commits) if before is None or c.number < before
        }
        base_number = max(
            (c.number for c in by_number.values() if c.is_full), default=0
        )
        return [c for c in by_number.values() if c.number >= base_number]

    def exists(self) -> bool:
        return bool(self.commits())

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self.commits()), default=0)

    def obsolete(self) -> list[str]:
        """List the subdirectories of superseded or uncommitted writes."""
        names = filter(_COMMIT_NAME.fullmatch, list_names(self.spark, self.path))
        return sorted(
            {f"{self.path}/{name}" for name in names} - {c.path for c in self.commits()}
        )

    @contextmanager
    def commit(self, *, full: bool, number: int | None = None) -> Iterator[str]:
        """Yield a new subdirectory to write to, and commit it if the block succeeds."""
        if number is None:
            number = self.last_commit() + 1
        name = f"{number:010d}-{'full' if full else 'delta'}-{uuid.uuid4().hex}"
        yield f"{self.path}/{name}"
        create_file(self.spark, f"{self.path}/_commits/{name}")


class Table(VersionedFolder):
    """A versioned Parquet table with a declared schema, supporting replace and append."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def replace(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back."""
        with self.commit(full=True, number=number) as folder:
            self._write(rows, folder)
        return self._load([folder])

    def append(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Append ``rows`` and read them back.

        Streaming jobs pass the batch id as ``number`` to make retries idempotent.
        """
        with self.commit(full=False, number=number) as folder:
            self._write(rows, folder)
        return self._load([folder])

    def read(self, before: int | None = None) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if there are no commits."""
        return self.scan(self.commits(before))

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        if not commits:
            return create_local_dataframe(self.spark, [], self.schema)
        return self._load([commit.path for commit in commits])

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)


class KeyedTable(Table):
    """A merge-on-read Parquet table with a primary key. Upserts write only the changed rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Insert or replace rows by key. Keys must be unique within ``rows``."""
        self.append(rows, number)
        self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single full commit if it has too many deltas."""
        commits = self.commits()
        if len(commits) > MAX_DELTAS:
            self.replace(self.read(), commits[-1].number)

    def read(self, before: int | None = None) -> DataFrame:
        return reduce(DataFrame.union, self.parts(before))

    def parts(self, before: int | None = None) -> list[DataFrame]:
        """Return the unchanged and changed rows. Joining each by key separately shuffles it once."""
        commits = self.commits(before)
        if len(commits) < 2:
            return [self.scan(commits)]
        base, *deltas = commits
        changed_df = self.scan(deltas)
        if len(deltas) > 1:
            delta_dfs = [
                self.scan([c]).withColumn("_commit", F.lit(c.number)) for c in deltas
            ]
            changed_df = keep_last(
                reduce(DataFrame.union, delta_dfs), self.key, "_commit"
            )
        base_df = self.scan([base])
        unchanged_df = base_df.join(self.scan(deltas), self.key, "left_anti")
        return [
            unchanged_df.select(base_df.columns),
            changed_df.select(base_df.columns),
        ]


class AggregateTable(KeyedTable):
    """A keyed table of aggregates, where upserted values are merged with the existing row.

    ``min_*`` columns take the minimum, ``max_*`` the maximum, and other non-key columns are summed.
    """

    def read(self, before: int | None = None) -> DataFrame:
        return self.merged(self.scan(self.commits(before)))

    def merged(self, rows: DataFrame) -> DataFrame:
        """Merge the partial aggregates in ``rows`` into one row per key."""
        agg_exprs = (
            {"min_": F.min, "max_": F.max}.get(name[:4], F.sum)(name).alias(name)
            for name in rows.columns
            if name not in self.key
        )
        return rows.groupBy(*self.key).agg(*agg_exprs)
