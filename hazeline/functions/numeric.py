"""Missing values, limits and rounding. Null is the only marker of a missing value."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_column(value: Column | str) -> Column:
    """Accept a column or its name."""
    return F.col(value) if isinstance(value, str) else value


def sql_double(value: float | None) -> str:
    """A number as SQL text, with every digit. Long formulas are quicker to build as text."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def nan_to_null(value: Column | str) -> Column:
    """Turn NaN into null and leave infinities alone."""
    return F.nanvl(value, F.lit(None))


def finite(value: Column | str) -> Column:
    """The value as a double, or null if it is missing or infinite (NaN sorts above infinity)."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def clip(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Limit a value to [low, high]. A null value stays null; a null limit does not apply."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Scale by a power of ten, take the nearest whole number (even on ties) and scale back."""
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale


def round_for_comparison(value: Column | str) -> Column:
    """Keep six decimals, so that the last bits of a sum cannot tip a comparison."""
    value = as_column(value)
    return F.when(F.abs(value) < 2.0**52 / 1e6, round_half_even(value, 6)).otherwise(
        value
    )


def flush_to_zero(value: Column | str) -> Column:
    """Report as 0 what differs from it by floating-point noise only."""
    value = as_column(value)
    return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def parse_number(text: Column) -> Column:
    """Read a finite decimal number, with optional sign and exponent; anything else is null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), finite(trimmed.try_cast("double")))


def is_constant(value: Column | str) -> Column:
    """Aggregate: whether all values are equal. Exact, where a computed variance is not."""
    return F.min(value) == F.max(value)


def sample_std(value: Column | str) -> Column:
    """Aggregate: the sample deviation; null below two values and exactly 0 for equal ones."""
    return F.when(
        F.count(value) > 1,
        F.when(is_constant(value), 0.0).otherwise(F.stddev_samp(value)),
    )
