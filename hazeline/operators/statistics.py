"""Summary statistics, approximate quartiles, pairwise correlations and Gram matrices."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numeric import clip, finite, is_constant, sample_std
from hazeline.operators.cleaning import aggregate_and_stack, stack
from hazeline.operators.quantiles import (
    QUARTILES,
    exact_quartiles,
    quartiles_column_name,
    unpack_quartiles,
)

STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")
# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000
# Maximum number of sketches per column to merge in one task.
MAX_SKETCHES = 4_096


def summary_aggregates(column: str) -> dict[str, Column]:
    """Return mean, sample standard deviation, min and max aggregates over finite values."""
    value = finite(column)
    return {
        "mean": F.avg(value),
        "std": sample_std(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def describe(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    count_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group and ``measure`` with ``count_aggregates`` and exact statistics.

    Groups may be of any size, up to the whole table when there are no keys.
    """
    totals = aggregate_and_stack(
        df,
        keys,
        "measure",
        {
            name: {**count_aggregates(name), **summary_aggregates(name)}
            for name in columns
        },
    )
    quartiles = stack(
        exact_quartiles(df, keys, columns),
        keys,
        "measure",
        {
            name: unpack_quartiles(F.col(quartiles_column_name(name)))
            for name in columns
        },
    )
    summary = totals.join(quartiles, [*keys, "measure"], "left")
    return summary.select(*keys, "measure", *count_aggregates(columns[0]), *STATISTICS)


def approximate_quartiles(column: str) -> Column:
    """Return an aggregate that estimates quartiles of finite values with a bounded-size sketch."""
    return F.percentile_approx(
        finite(column), list(QUARTILES.values()), SKETCH_ACCURACY
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce input partitions to limit the number of sketches to merge as the data grows."""
    return df.coalesce(MAX_SKETCHES)


def compute_gram_matrix(
    df: DataFrame, keys: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Compute each group's Gram matrix (sums of pairwise products), flattened into ``products``.

    A constant 1 is prepended to the terms, so the first row holds the count and the column sums.
    The matrix row index is a grouping key because a single set of aggregates for the whole matrix
    would be too wide for whole-stage codegen.
    """
    factors = F.posexplode(F.array(F.lit(1.0), *terms)).alias("row_no", "factor")
    sums = F.array(
        F.sum("factor"), *(F.expr(f"sum(factor * {term})") for term in terms)
    )
    matrix_rows = (
        df.select(*keys, *terms, factors)
        .groupBy(*keys, "row_no")
        .agg(sums.alias("sums"))
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("row_no", "sums")))
    return matrix_rows.groupBy(*keys).agg(
        F.flatten(sorted_rows["sums"]).alias("products")
    )


def compute_correlations(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the Pearson correlation per group and column pair, over rows where both are finite.

    The result is null with fewer than two such rows, or if either column is constant among them.
    Grouping by pair, instead of using one set of aggregates each, preserves whole-stage codegen.
    """
    names = sorted({name for pair in pairs for name in pair})

    def column_index(side: int) -> Column:
        return F.get(F.lit([names.index(pair[side]) for pair in pairs]), "pair")

    a, b = F.col("a"), F.col("b")
    paired = (
        df.select(*keys, F.array(*map(finite, names)).alias("values"))
        .withColumn("pair", F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))))
        .withColumns(
            {
                "a": F.get("values", column_index(0)),
                "b": F.get("values", column_index(1)),
            }
        )
        .withColumns({"a": F.when(b.isNotNull(), a), "b": F.when(a.isNotNull(), b)})
    )
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    both_vary = ~is_constant(a) & ~is_constant(b)
    correlations = paired.groupBy(*keys, "pair").agg(
        F.count(a).alias("n_pairs"),
        F.when(both_vary, clip(pearson, -1.0, 1.0)).alias("r"),
    )
    return correlations.select(
        *keys,
        F.get(F.lit(names), column_index(0)).alias("feature_a"),
        F.get(F.lit(names), column_index(1)).alias("feature_b"),
        "n_pairs",
        F.when(column_index(0) == column_index(1), F.signum("r"))
        .otherwise(F.col("r"))
        .alias("correlation"),
    )
