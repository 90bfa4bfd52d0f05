"""Partition the feature space into regions that each fit in one task.

Neighbour search needs similar rows to be co-located. Each row belongs to a ``part`` (a station or
the whole network), and oversized parts are split, one tier at a time, until every region's row
count is within the limit. Splits are stored as DataFrames and rows are assigned to regions with
one join per tier, so nothing has to fit on a single machine.

Regions use binary heap numbering: the root is 1, and the children of ``r`` are ``2r`` and
``2r + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.columns import FEATURE_COLS, KEY_COLS
from hazeline.models.base import from_matrix, to_matrix
from hazeline.models.data import VECTOR_COL
from hazeline.models.trees import compute_split_thresholds
from hazeline.session import GROUP_ROWS
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

PART, REGION = "part", "region"
REGION_KEY_COLS = [PART, REGION]
ROOT_REGION = 1

# Approximate sample size per region, minimum samples needed to split a node, and maximum tree
# depth per tier. Together they split a region into at most about 200 subregions per tier.
GUIDE_POINTS = 16_384
MIN_GUIDE_POINTS = 128
TIER_DEPTH = 12
# Target a size below the limit so that few subregions exceed it and need another tier.
_FILL_FACTOR = 0.75
# Each row holds one region's split tree, with one array element per node. A point moves to the
# node's ``child``, or to ``child + 1`` if it exceeds the threshold. Leaves point to themselves.
_TIER_SCHEMA = (
    "part bigint, region bigint, feature array<int>, threshold array<double>, "
    "child array<int>, piece array<bigint>"
)
_SPLIT_DTYPE = np.dtype(
    [("feature", "i4"), ("threshold", "f8"), ("child", "i4"), ("piece", "i8")]
)


@dataclass(frozen=True)
class RegionPartitioner:
    """Assigns points to regions using one DataFrame of split trees per tier."""

    tiers: Sequence[DataFrame] = ()

    @classmethod
    def divide(cls, points: DataFrame, max_points: int) -> RegionPartitioner:
        """Split until no region exceeds ``max_points``. Callers must deduplicate points first."""
        if max_points < MIN_GUIDE_POINTS:
            raise ValueError(
                f"a region must be allowed at least {MIN_GUIDE_POINTS} points"
            )
        partitioner = cls()
        while True:
            assigned_df = partitioner.locate(points)
            sizes_df = assigned_df.groupBy(*REGION_KEY_COLS).agg(
                F.count("*").alias("size")
            )
            oversized_df = materialize(sizes_df.filter(F.col("size") > max_points))
            if oversized_df.isEmpty():
                return partitioner
            sample_df = assigned_df.join(
                broadcast_if_small(oversized_df), REGION_KEY_COLS
            ).filter(
                F.pmod(F.xxhash64(*REGION_KEY_COLS, VECTOR_COL), F.col("size"))
                < GUIDE_POINTS
            )
            tier = spread(sample_df, REGION_KEY_COLS).applyInArrow(
                lambda sample: _split_region(sample, max_points), _TIER_SCHEMA
            )
            partitioner = cls([*partitioner.tiers, materialize(tier)])

    def locate(self, points: DataFrame) -> DataFrame:
        """Add a ``region`` column identifying the region that contains each point."""
        goes_right = f"get({VECTOR_COL}, get(feature, node)) > get(threshold, node)"
        next_node = F.expr(f"get(child, node) + if({goes_right}, 1, 0)")
        # An unrolled traversal supports codegen, unlike a lambda. Exploding the single result stops
        # Catalyst from inlining it into a later filter or join, where it would triple at each step.
        region = F.explode(F.array(F.coalesce(F.get("piece", "node"), REGION))).alias(
            REGION
        )
        assigned_df = points.withColumn(REGION, F.lit(ROOT_REGION).cast("bigint"))
        for tier in map(broadcast_if_small, self.tiers):
            assigned_df = assigned_df.join(tier, REGION_KEY_COLS, "left").withColumn(
                "node", F.lit(0)
            )
            for _ in range(TIER_DEPTH):
                assigned_df = assigned_df.withColumn("node", next_node)
            assigned_df = assigned_df.select(*points.columns, region)
        return assigned_df

    def within(self, points: DataFrame, distance: Column) -> DataFrame:
        """Return one row for each point and each ``region`` within ``distance`` of it."""
        routed_df = points.select(
            "*",
            distance.alias("reach"),
            F.lit(ROOT_REGION).cast("bigint").alias(REGION),
            F.lit([0.0] * len(FEATURE_COLS)).alias("gaps"),
        )
        for tier_idx, tier in enumerate(self.tiers):
            input_df = materialize(routed_df) if tier_idx else routed_df
            routed_df = by_region(
                input_df, tier, _route_to_subregions, routed_df.schema
            )
        return routed_df.drop("reach", "gaps")

    def save(self, folder: str) -> int:
        """Write each tier as Parquet and return the number of tiers."""
        for tier_idx, tier in enumerate(self.tiers):
            tier.write.parquet(f"{folder}/tier-{tier_idx}")
        return len(self.tiers)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, n_tiers: int) -> RegionPartitioner:
        paths = (f"{folder}/tier-{tier_idx}" for tier_idx in range(n_tiers))
        return cls([spark.read.schema(_TIER_SCHEMA).parquet(path) for path in paths])


def _split_region(sample: pa.Table, max_points: int) -> pa.Table:
    """Split a region until each subregion's size, estimated from the sample, is small enough."""
    part, region, size = (
        sample[name][0].as_py() for name in (*REGION_KEY_COLS, "size")
    )
    x = to_matrix(sample[VECTOR_COL])
    min_samples_split = max(MIN_GUIDE_POINTS, _FILL_FACTOR * max_points * len(x) / size)
    subregions = [(region, np.lexsort(x.T))]
    nodes = []
    for subregion, indices in subregions:
        if len(indices) < min_samples_split or subregion >> TIER_DEPTH == region:
            nodes.append((0, math.inf, len(nodes), subregion))
            continue
        feature, threshold = _find_best_split(x[indices])
        nodes.append((feature, threshold, len(subregions), subregion))
        goes_right = x[indices, feature] > threshold
        subregions += [
            (2 * subregion, indices[~goes_right]),
            (2 * subregion + 1, indices[goes_right]),
        ]
    splits = np.array(nodes, _SPLIT_DTYPE)
    arrays = {name: splits[name].copy() for name in _SPLIT_DTYPE.names}
    return pa.Table.from_pylist([{PART: part, REGION: region, **arrays}])


def _find_best_split(x: np.ndarray) -> tuple[int, float]:
    """Return the (feature, threshold) split with the largest variance reduction in that feature.

    Each side gets at least a third of the rows, or as close to that as ties allow.
    """
    values = np.sort(x, axis=0)
    n_left = np.arange(1, len(x))[:, None]
    n_right = len(x) - n_left
    gain = np.cumsum(values - values.mean(axis=0), axis=0)[:-1] ** 2 / (
        n_left * n_right
    )
    balance = np.minimum(np.minimum(n_left, n_right), len(x) / 3) * (
        values[:-1] < values[1:]
    )
    row, feature = divmod(
        int(np.where(balance == balance.max(), gain, -1).argmax()), x.shape[1]
    )
    return feature, float(compute_split_thresholds(*values[row : row + 2, feature]))


def _route_to_subregions(points: pa.Table, tier: pa.Table) -> pa.Table:
    """Route each point through the split tree to every subregion within its search radius.

    ``gaps`` holds the per-feature distance from the point to its current subregion.
    """
    if not len(tier):
        return points
    (splits,) = tier.to_pylist()
    x = to_matrix(points[VECTOR_COL])
    radius = points["reach"].to_numpy()
    stack = [(0, np.arange(len(x)), to_matrix(points["gaps"]))]
    leaf_matches = []
    while stack:
        node, indices, gaps = stack.pop()
        feature = splits["feature"][node]
        child = splits["child"][node]
        if child == node:
            leaf_matches.append(
                (indices, np.full(len(indices), splits["piece"][node]), gaps)
            )
            continue
        offset = x[indices, feature] - splits["threshold"][node]
        # Squared radius minus the squared gaps along all other features.
        max_sq_gap = (
            radius[indices] ** 2 - np.vecdot(gaps, gaps) + gaps[:, feature] ** 2
        )
        for side, signed_distance in enumerate((offset, -offset)):
            gap = np.maximum(gaps[:, feature], signed_distance)
            in_range = np.flatnonzero(gap * gap <= max_sq_gap)
            child_gaps = gaps.take(in_range, axis=0)
            child_gaps[:, feature] = gap[in_range]
            stack.append((child + side, indices[in_range], child_gaps))
    indices, subregions, gaps = map(np.concatenate, zip(*leaf_matches))
    routed = points.drop_columns([REGION, "gaps"]).take(indices)
    return routed.append_column(REGION, [subregions]).append_column(
        "gaps", from_matrix(gaps)
    )


def spread(df: DataFrame, keys: Sequence[str], tasks_per_core: int = 4) -> GroupedData:
    """Group by ``keys`` with a fixed partition count so AQE does not coalesce CPU-heavy tasks."""
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        tasks_per_core * spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def by_region(
    queries: DataFrame,
    contents: DataFrame,
    answer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup ``queries`` and ``contents`` by region and apply ``answer`` to each group.

    To handle skew, a region with many queries is salted across several tasks, each with a copy of
    its contents. Regions without queries are filtered out before they reach the Python workers.
    """
    n_shards = F.ceil(F.count("*") / GROUP_ROWS.of(queries.sparkSession)).alias(
        "shards"
    )
    shard_counts_df = broadcast_if_small(
        materialize(queries.groupBy(*REGION_KEY_COLS).agg(n_shards))
    )
    salted_df = queries.join(shard_counts_df, REGION_KEY_COLS).select(
        *queries.columns, F.pmod(F.xxhash64(*KEY_COLS), F.col("shards")).alias("shard")
    )
    replicated_df = contents.join(shard_counts_df, REGION_KEY_COLS).select(
        *contents.columns,
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
    )
    keys = [*REGION_KEY_COLS, "shard"]
    cogrouped = spread(salted_df, keys).cogroup(spread(replicated_df, keys))
    return cogrouped.applyInArrow(
        lambda rows, content: answer(rows.drop_columns("shard"), content),
        schema.toNullable(),
    )
