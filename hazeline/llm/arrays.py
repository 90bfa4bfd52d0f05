"""Array expressions that are not built into Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array.

    Uses a Hillis-Steele scan, which doubles the stride at each step. Appending one sum at a time
    would copy the array for every element.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(initial: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return let(values.cast("array<bigint>"), scan)
