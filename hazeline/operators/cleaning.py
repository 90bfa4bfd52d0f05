"""DataFrame cleaning and reshaping helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from hazeline.functions.numeric import finite, nan_to_null


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


def fill_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set missing and infinite values to 0, keeping each column's type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.coalesce(finite(name), F.lit(0.0)).cast(dtypes[name])
            for name in columns
        }
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def flatten_feed(feed_df: DataFrame) -> DataFrame:
    """Flatten the feed's ``components`` struct into concentration columns and replace NaN with null."""
    return nans_to_nulls(feed_df.select("*", "components.*").drop("components"))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def _build_struct_array(
    variable_col: str, rows: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    return F.array(
        *(
            F.struct(F.lit(key).alias(variable_col), *alias_columns(row))
            for key, row in rows.items()
        )
    )


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    variable_col: str,
    rows: Mapping[str | int, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot each row into one row per entry of ``rows``, with the entry's key in ``variable_col``."""
    return df.select(*id_cols, F.inline(_build_struct_array(variable_col, rows)))


def aggregate_and_stack(
    df: DataFrame,
    keys: Sequence[str],
    variable_col: str,
    rows: Mapping[str | int, Mapping[str, Column]],
) -> DataFrame:
    """Compute all aggregates in a single pass, then unpivot them as in :func:`stack`."""
    aggregated_df = df.groupBy(*keys).agg(
        _build_struct_array(variable_col, rows).alias("_rows")
    )
    return aggregated_df.select(*keys, F.inline("_rows"))
