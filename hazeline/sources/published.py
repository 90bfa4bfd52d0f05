"""CSV exports for downstream consumers, published at a stable path that holds a single version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.cleaning import nans_to_nulls
from hazeline.sources.folders import exists, list_names, move, staging_folder


class PublishedCsv:
    """CSV files with headers in ``path``. Older versions are numbered directories in ``archive``.

    A new version is staged and then swapped in by renaming, so readers see the old files, the new
    files or, briefly, none. Nulls and NaNs are written as empty fields. Timestamps are formatted
    as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only when nonzero.
    """

    def __init__(self, spark: SparkSession, path: str, archive: str, schema: str):
        self.spark = spark
        self.path = path
        self.archive = archive
        self.schema = schema
        self._waiting = f"{archive}/_next"

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` and read them back. The result is valid until the next publish."""
        self.resume()
        ts_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"]
        output_df = nans_to_nulls(rows).withColumns(
            {c: F.col(c).cast("string") for c in ts_cols}
        )
        with staging_folder(self.spark, self.archive) as staging_path:
            output_df.write.csv(staging_path, header=True)
            move(self.spark, staging_path, self._waiting)
        self.resume()
        return self.read()

    def resume(self) -> None:
        """Publish any fully written pending version, such as one left by an interrupted run."""
        if exists(self.spark, self._waiting):
            if self.exists():
                versions = map(
                    int, filter(str.isdigit, list_names(self.spark, self.archive))
                )
                move(
                    self.spark,
                    self.path,
                    f"{self.archive}/{max(versions, default=0) + 1:010d}",
                )
            move(self.spark, self._waiting, self.path)

    def read(self) -> DataFrame:
        """Read all published files, failing on any record that does not match the schema."""
        reader = self.spark.read.options(
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]", recursiveFileLookup=True
        )
        return reader.csv(
            self.path, self.schema, header=True, enforceSchema=False, mode="FAILFAST"
        )
