"""Helpers for writing input tables, running SQL over them, and comparing results."""

import io
import math
import os
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.sources import published, versioned
from hazeline.sources.tables import SCHEMAS


def get_env_folder_or_skip(env_var, *parts):
    """Return a path under the directory in ``env_var``, or skip the test if it is unset."""
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return os.path.join(os.environ[env_var], *parts)


def write_tables(folder, **rows):
    """Write every input table; rows are tuples in column order, or dicts that may omit nulls."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        data = rows.get(name, ())
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in data
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_pandas(df, *sort_cols):
    """Convert a Spark DataFrame or Arrow table to pandas, sorted by ``sort_cols`` if given."""
    pdf = (df if isinstance(df, pa.Table) else df.toArrow()).to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def _sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _strictly_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_strictly_equal, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def compute_expected_scores(rows, predicted):
    """Compute model comparison metrics from a pandas DataFrame with ``aqi`` and ``data_split``."""
    scores = {}
    for split in ("train", "test"):
        split_pdf = rows.assign(error=rows.aqi - np.asarray(predicted))[
            rows.data_split == split
        ]
        scores[f"{split}_rows"] = len(split_pdf)
        scores[f"{split}_rmse"] = math.sqrt((split_pdf.error**2).mean(skipna=False))
        scores[f"{split}_r2"] = 1 - scores[f"{split}_rmse"] ** 2 / split_pdf.aqi.var(
            ddof=0
        )
    scores["rmse_gap"] = abs(scores["train_rmse"] - scores["test_rmse"])
    scores["r2_gap"] = abs(scores["train_r2"] - scores["test_r2"])
    return {**scores, "combined_score": scores["test_rmse"] + scores["rmse_gap"]}


def assert_scores_match(reported, rows, predicted):
    """Assert that a model comparison row matches the metrics computed from the predictions."""
    expected = compute_expected_scores(rows, predicted)
    assert {name: reported[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(folder):
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def stopped_before_commit(path_part, occurrence=1):
    """Inject a failure after the enclosed job writes to a table but before it commits."""
    matching_calls = []

    def inject_failure(commit):
        def wrapper(spark, *paths):
            if path_part in f"{paths[-1]}/":
                matching_calls.append(paths)
                if len(matching_calls) == occurrence:
                    raise OSError("stopped on purpose")
            commit(spark, *paths)

        return wrapper

    with (
        mock.patch.object(
            versioned, "create_file", inject_failure(versioned.create_file)
        ),
        mock.patch.object(published, "move", inject_failure(published.move)),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        yield
