"""CSV jobs: validate and import archived observations, and export the observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, MEASURE_COLS, STATION_COL
from hazeline.operators.cleaning import alias_columns
from hazeline.operators.dedup import top_rows
from hazeline.sources.csv_archive import parse_archive, read_csv_files
from hazeline.sources.observation_store import ARCHIVED
from hazeline.sources.sizes import repartition_if_small
from hazeline.sources.tables import read_table
from hazeline.sources.workspace import Workspace


def _read_archive_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    if csv_dir:
        return parse_archive(read_csv_files(spark, csv_dir))
    return parse_archive(
        repartition_if_small(read_table(spark, data_dir, "archive_files"))
    )


def validate_csv_archive(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Report whether each archived file would pass a strict load, and where it would fail.

    If ``csv_dir`` is set, read its ``station_id=<id>`` directories instead of ``archive_files``.
    """
    error = F.col("problem")
    is_data_line = F.col("line_no") > 1
    metrics = {
        "data_lines": F.count_if(is_data_line),
        "wrong_width": F.count_if(error == "wrong_width"),
        "bad_times": F.count_if(error == "bad_time"),
        "first_bad_line": F.min(F.when(error.isNotNull(), F.col("line_no"))),
    }
    file_stats = (
        _read_archive_lines(spark, data_dir, csv_dir)
        .groupBy("file_id", STATION_COL)
        .agg(
            F.max(F.when(~is_data_line, error)).alias("rejected_as"),
            F.max("header").alias("header"),
            *alias_columns(metrics),
        )
    )
    data_status = F.when(F.col("first_bad_line").isNull(), "clean").otherwise(
        "bad_lines"
    )
    return file_stats.select(
        "file_id",
        STATION_COL,
        F.coalesce("rejected_as", data_status).alias("verdict"),
        "header",
        *(
            F.when(F.col("rejected_as").isNull(), F.col(name)).alias(name)
            for name in metrics
        ),
    )


def import_csv_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the valid lines of all archived files into one typed table, and return it.

    Rejected files and lines are written to ``archive_quarantine`` with their text and a reason.
    If ``csv_dir`` is set, read its ``station_id=<id>`` directories instead of ``archive_files``.
    """
    return _import_valid_lines(Workspace(spark, work_dir), data_dir, csv_dir).drop(
        "file_name"
    )


def _import_valid_lines(
    workspace: Workspace, data_dir: str, csv_dir: str | None
) -> DataFrame:
    is_rejected = F.col("problem").isNotNull()
    lines = _read_archive_lines(workspace.spark, data_dir, csv_dir).drop("header")
    lines = lines.withColumn("line", F.when(is_rejected, F.col("line"))).persist()
    try:
        rejected = lines.filter(is_rejected).select(
            "file_id",
            "file_name",
            STATION_COL,
            "line_no",
            F.col("problem").alias("reason"),
            "line",
        )
        workspace.write_table("archive_quarantine", rejected)
        accepted = lines.filter(~is_rejected & (F.col("line_no") > 1))
        columns = "file_id", "file_name", "line_no", *KEY_COLS, *MEASURE_COLS
        return workspace.write_table("archived_observations", accepted.select(*columns))
    finally:
        lines.unpersist()


def backfill_from_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Import the archive, backfill the observation store, and return the inserted readings.

    On duplicate keys, existing rows take precedence, then the earliest file and line. With
    ``csv_dir``, files are ordered by name and no input table is read, so a store can be
    initialized from CSV files alone.
    """
    workspace = Workspace(spark, work_dir)
    store = (
        workspace.observation_store() if csv_dir else workspace.started_store(data_dir)
    )
    lines = _import_valid_lines(workspace, data_dir, csv_dir)
    file_sort_col = "file_name" if csv_dir else "file_id"
    inserted = store.add(
        top_rows(lines, KEY_COLS, [file_sort_col, "line_no"], 1), ARCHIVED, "file_id"
    )
    return inserted.select(
        F.col("source_id").alias("file_id"), *KEY_COLS, *MEASURE_COLS
    )


def export_observations_csv(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export the observation history to CSV, overwriting the last export, and read it back."""
    workspace = Workspace(spark, work_dir)
    return workspace.observation_export().replace(
        repartition_if_small(workspace.history(data_dir))
    )
