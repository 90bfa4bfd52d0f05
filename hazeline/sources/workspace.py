"""Directory layout for data that persists between job runs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.feature_table import FeatureTable
from hazeline.sources.folders import list_names, new_scratch_path
from hazeline.sources.forecast_files import ForecastFiles
from hazeline.sources.observation_store import ObservationStore, as_observations
from hazeline.sources.published import PublishedCsv
from hazeline.sources.tables import SCHEMAS, read_table
from hazeline.sources.versioned import Table, VersionedFolder

# Subdirectory for superseded versions of published files.
_ARCHIVE = "archive"


def read_history(spark: SparkSession, data_dir: str, work_dir: str | None) -> DataFrame:
    """Read observations from the store in ``work_dir``, falling back to the input table."""
    if (
        work_dir
        and (store := Workspace(spark, work_dir).observation_store()).table.exists()
    ):
        return as_observations(store.read())
    return read_table(spark, data_dir, "observations")


class Workspace:
    """Provides access to the stores, models and reports under ``root``.

    ``root`` defaults to a new scratch directory that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "work")).rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def observation_store(self, path_override: str | None = None) -> ObservationStore:
        return ObservationStore(self.spark, path_override or self.path("observations"))

    def started_store(
        self, data_dir: str, path_override: str | None = None
    ) -> ObservationStore:
        """Return the store, initializing it from the ``observations`` table if it does not exist."""
        store = self.observation_store(path_override)
        if not store.table.exists():
            store.create_from(read_table(self.spark, data_dir, "observations"))
        return store

    def history(self, data_dir: str) -> DataFrame:
        return read_history(self.spark, data_dir, self.root)

    def feature_table(self, version: int = 1) -> FeatureTable:
        """Return the feature table, configured to tag writes with the store's current commit."""
        store_commit = self.observation_store().table.last_commit()
        return FeatureTable(self.spark, self.path("features"), store_commit, version)

    def forecast_files(self) -> ForecastFiles:
        return ForecastFiles(
            self.spark, self.path("forecast"), self.path(_ARCHIVE, "forecast")
        )

    def observation_export(self) -> PublishedCsv:
        folders = self.path("observations_csv"), self.path(_ARCHIVE, "observations_csv")
        return PublishedCsv(self.spark, *folders, SCHEMAS["observations"])

    def model_folder(
        self, name: str, path_override: str | None = None
    ) -> VersionedFolder:
        return VersionedFolder(self.spark, path_override or self.path("models", name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table ``name`` with ``df`` and read it back."""
        schema = df.schema.toNullable().toDDL()
        return Table(self.spark, self.path("tables", name), schema).replace(df)

    def has_table(self, name: str) -> bool:
        return VersionedFolder(self.spark, self.path("tables", name)).exists()

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of the table ``name``."""
        commits = VersionedFolder(self.spark, self.path("tables", name)).commits()
        if not commits:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.spark.read.parquet(*(commit.path for commit in commits))

    def expired(self, keep: int) -> Iterator[str]:
        """Yield the paths of superseded versions, excluding the ``keep`` most recent per table."""

        def list_paths(folders: list[str]) -> list[str]:
            return [
                f"{path}/{name}"
                for path in folders
                for name in list_names(self.spark, path)
            ]

        stream_dirs = list_paths(list_paths([self.path("streams")]))
        artifact_dirs = list_paths(
            [
                self.path("models"),
                self.path("tables"),
                *list_paths([self.path("features")]),
            ]
        )
        store = self.observation_store()
        table_dirs = (
            store.table.path,
            store.saved_ends.path,
            *artifact_dirs,
            *stream_dirs,
            *list_paths(stream_dirs),
        )
        superseded = [
            VersionedFolder(self.spark, path).obsolete() for path in table_dirs
        ]
        for archive in list_paths([self.path(_ARCHIVE)]):
            superseded.append(
                [p for p in list_paths([archive]) if p.rpartition("/")[2].isdigit()]
            )
        for versions in superseded:
            yield from versions[: max(len(versions) - keep, 0)]
