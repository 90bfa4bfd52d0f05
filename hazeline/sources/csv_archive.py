"""Parsing of archived observation CSVs, whose headers vary in case, order and completeness.

Spark's CSV source applies one column order to all files. This module parses each file using its
own header, and records line numbers and the reason each malformed line was rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.clock import parse_timestamp
from hazeline.functions.numeric import parse_number
from hazeline.sources.tables import MEASURE_FIELDS

# Maps column names to CSV header names where they differ.
HEADER_NAMES = {"ts": "timestamp", "provider_aqi": "aqi"}


def read_csv_files(
    spark: SparkSession, path: str, station_id: int | None = None
) -> DataFrame:
    """Read CSV files into the ``archive_files`` schema, one row per file.

    All files are assigned to ``station_id``. If it is omitted, they must be in partition
    directories named ``station_id=<id>``.
    """
    file_path = F.col("_metadata.file_path")
    station_col = F.col("station_id") if station_id is None else F.lit(station_id)
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64(file_path).alias("file_id"),
        station_col.cast("bigint").alias("station_id"),
        file_path.alias("file_name"),
        F.col("value").alias("csv_text"),
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a header name and replace spaces with underscores."""
    return F.translate(F.lower(name), " ", "_")


def parse_archive(files_df: DataFrame) -> DataFrame:
    """Parse each file into a file-level row (``line_no`` 1) and one row per non-empty data line.

    ``problem`` is ``empty`` or ``bad_header`` for a rejected file, whose data lines are dropped,
    ``wrong_width`` or ``bad_time`` for a rejected line, and null otherwise. ``header`` is set on
    the file-level row; ``ts`` and the measures are set on valid lines.
    """
    header = F.col("header")
    fields = F.col("fields")
    is_file_row = F.col("line_no") == 1
    measure_schema = StructType.fromDDL(MEASURE_FIELDS)
    file_error = F.when(header.isNull(), "empty").when(
        ~F.array_contains(header, HEADER_NAMES["ts"])
        | (F.size(F.array_distinct(header)) < F.size(header)),
        "bad_header",
    )
    # A column missing from the header gets index -1, for which F.get returns null.
    column_indices = {
        f"{name}_at": F.array_position(header, HEADER_NAMES.get(name, name)).cast("int")
        - 1
        for name in ("ts", *measure_schema.names)
    }
    lines = F.when(F.col("file_problem").isNull(), F.col("lines"))
    lines_df = (
        files_df.withColumn("lines", F.split(F.nullif("csv_text", F.lit("")), r"\r?\n"))
        .withColumn("header", F.split(normalize_name(F.get("lines", 0)), ","))
        .withColumns({"file_problem": file_error, **column_indices})
        .select(
            "*",
            F.posexplode(lines.otherwise(F.array(F.get("lines", 0)))).alias(
                "line_no", "line"
            ),
        )
        .withColumn("line_no", F.col("line_no") + 1)
        .filter(is_file_row | (F.col("line") != ""))
        .withColumn("fields", F.split("line", ","))
        .withColumn("ts", parse_timestamp(F.get(fields, "ts_at")))
    )
    rejection_reason = (
        F.when(is_file_row, F.col("file_problem"))
        .when(F.size(fields) != F.size(header), "wrong_width")
        .when(F.col("ts").isNull(), "bad_time")
    )
    return lines_df.select(
        "file_id",
        "line_no",
        "station_id",
        "ts",
        *(
            parse_number(F.get(fields, f"{m.name}_at"))
            .try_cast(m.dataType)
            .alias(m.name)
            for m in measure_schema
        ),
        "file_name",
        F.when(is_file_row, header).alias("header"),
        "line",
        rejection_reason.alias("problem"),
    )
