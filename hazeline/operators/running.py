"""Running aggregates over ordered groups: last non-null value, cumulative sum and maximum.

:func:`running` uses a plain window, for groups known to fit in one task.
:func:`with_sliced_running_aggregates` gives the same result for groups of any size. It
range-partitions rows into slices of similar size, applies the window within each slice, and
combines the result with the partial aggregates of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.operators.skew import repartition_by_size
from hazeline.session import GROUP_ROWS
from hazeline.sources.folders import materialize

# Maximum slices per group, which also limits the partial aggregates merged in one task.
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 200
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Ordering:
    """Partition ``keys`` and sort ``columns`` of a window. Ties within a group are not allowed.

    ``position`` is a numeric expression that is non-decreasing in ``columns``. Slices are ranges
    of its values.
    """

    keys: Sequence[str]
    columns: Sequence[Column]
    position: Column
    descending: bool = False

    def earlier(self, keys: Sequence[str], columns: Sequence[Column]) -> WindowSpec:
        """Return a window over all rows before the current one, in this sort direction."""
        sort_cols = [column.desc() if self.descending else column for column in columns]
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def last(self, value: Column) -> Column:
        """Return an aggregate expression for the last non-null value in this ordering."""
        agg_fn = F.min_by if self.descending else F.max_by
        sort_key = F.struct(*self.columns) if len(self.columns) > 1 else self.columns[0]
        return agg_fn(value, F.when(value.isNotNull(), sort_key))


@dataclass(frozen=True)
class RunningAggregate:
    """Functions to aggregate over a window, aggregate a whole slice, and merge across slices."""

    over_window: Callable[[Column, WindowSpec], Column]
    over_slice: Callable[[Column, Ordering], Column]
    with_carried: Callable[[Column, Column], Column]


LAST_NON_NULL = RunningAggregate(
    over_window=lambda value, window: F.last(value, ignorenulls=True).over(window),
    over_slice=lambda value, ordering: ordering.last(value),
    with_carried=F.coalesce,
)
SUM = RunningAggregate(
    over_window=lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0)),
    over_slice=lambda value, _: F.sum(value),
    with_carried=lambda local_sum, prefix_sum: local_sum + prefix_sum,
)
MAX = RunningAggregate(
    over_window=lambda value, window: F.max(value).over(window),
    over_slice=lambda value, _: F.max(value),
    with_carried=F.greatest,
)


def running(
    df: DataFrame,
    ordering: Ordering,
    aggregate: RunningAggregate,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``values``, aggregated over the group's preceding rows."""
    window = ordering.earlier(ordering.keys, ordering.columns)
    return df.withColumns(
        {name: aggregate.over_window(v, window) for name, v in values.items()}
    )


def with_sliced_running_aggregates(
    df: DataFrame,
    ordering: Ordering,
    aggregate: RunningAggregate,
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute :func:`running` in slices to support groups of any size."""
    df = materialize(df)
    n_rows = df.count()
    n_slices = min(math.ceil(n_rows / GROUP_ROWS.of(df.sparkSession)), MAX_SLICES)
    if n_slices < 2:
        return running(df, ordering, aggregate, values)

    sliced = with_slice_number(df, n_rows, ordering.position, n_slices, _SLICE_COLUMN)
    slice_key = [*ordering.keys, _SLICE_COLUMN]

    partial_aggs = sliced.groupBy(*slice_key).agg(
        *(
            aggregate.over_slice(value, ordering).alias(name)
            for name, value in values.items()
        )
    )
    preceding_slices = ordering.earlier(ordering.keys, [F.col(_SLICE_COLUMN)])
    prefix_aggs = partial_aggs.select(
        *slice_key,
        *(
            aggregate.over_window(F.col(n), preceding_slices).alias(f"_carried_{n}")
            for n in values
        ),
    )
    preceding_rows = ordering.earlier(slice_key, ordering.columns)
    partitioned = repartition_by_size(sliced, n_rows, *slice_key)
    local_aggs = partitioned.withColumns(
        {n: aggregate.over_window(v, preceding_rows) for n, v in values.items()}
    )
    return local_aggs.join(prefix_aggs, slice_key, "left").select(
        *df.columns,
        *(
            aggregate.with_carried(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name in values
        ),
    )


def with_slice_number(
    df: DataFrame, n_rows: int, position: Column, n_slices: int, output_col: str
) -> DataFrame:
    """Bucket rows by ``position`` into up to ``n_slices`` similarly sized slices, numbered from 0.

    Split points are estimated once and then fixed, so they affect balance but never correctness.
    """
    with_position = df.withColumn("_position", position.cast("double"))
    sample = with_position.sample(
        min(1.0, _SAMPLES_PER_SLICE * n_slices / max(n_rows, 1)), seed=0
    )
    probabilities = [i / n_slices for i in range(1, n_slices)]
    splits = (
        sorted(set(sample.approxQuantile("_position", probabilities, 0.1 / n_slices)))
        if probabilities
        else []
    )
    if not splits:
        return df.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf],
        inputCol="_position",
        outputCol=output_col,
    )
    return bucketizer.transform(with_position).select(
        *df.columns, F.col(output_col).cast("int")
    )
