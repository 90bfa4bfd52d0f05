"""Nearest-neighbour search and regression without a cross join.

Each query first searches its own region to get a search radius, then searches only the other
regions that intersect that radius. The result is exact unless the radius is deliberately reduced
for an approximate search (Arya et al., 1998).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hazeline.columns import FEATURE_COLS, KEY_COLS, LABEL_COL, STATION_COL
from hazeline.models.base import PREDICTIONS_COL, extend_schema, to_matrix
from hazeline.models.data import VECTOR_COL, TrainingData, feature_vector_columns
from hazeline.models.regions import (
    PART,
    REGION_KEY_COLS,
    REGION,
    ROOT_REGION,
    RegionPartitioner,
    by_region,
)
from hazeline.operators.dedup import top_rows
from hazeline.session import NEIGHBOR_REGION_ROWS
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

# Array column of a row's neighbours, sorted by distance, then station ID, then timestamp.
NEIGHBORS_COL = "neighbors"
_NEIGHBOR_FIELDS = "distance double, station_id bigint, ts timestamp_ntz, aqi double"
# Number of distances a task computes at a time, sized to fit in the CPU cache.
_BLOCK_CELLS = 131_072
_GROUPS_PER_NEIGHBOR = 32


def _find_nearest_neighbors(k: int, queries: pa.Table, points: pa.Table) -> pa.Table:
    """Append each query's ``k`` nearest points in one region, limited to its search radius."""
    points = points.sort_by([(name, "ascending") for name in KEY_COLS])
    q = to_matrix(queries[VECTOR_COL])
    p = to_matrix(points[VECTOR_COL])
    query_idx, point_idx = _find_candidate_pairs(k, q, p, queries["radius"].to_numpy())
    distance = np.sqrt(((q[query_idx] - p[point_idx]) ** 2).sum(axis=1))
    order = np.lexsort((distance, query_idx))
    counts = np.bincount(query_idx, minlength=len(q))
    top_k = order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]
    columns = points.select([*KEY_COLS, LABEL_COL]).take(point_idx[top_k]).columns
    neighbors = pa.StructArray.from_arrays(
        [distance[top_k], *(column.combine_chunks() for column in columns)],
        ["distance", *KEY_COLS, LABEL_COL],
    )
    offsets = np.cumsum(np.concatenate([[0], np.minimum(counts, k)]), dtype=np.int32)
    return queries.append_column(
        NEIGHBORS_COL, pa.ListArray.from_arrays(offsets, neighbors)
    )


def _find_candidate_pairs(
    k: int, q: np.ndarray, p: np.ndarray, radius: np.ndarray
) -> np.ndarray:
    """Return candidate (query, point) indices using a matrix product with a rounding tolerance.

    Points are split into groups. The ``k``-th smallest group minimum bounds the search almost as
    tightly as the ``k``-th smallest distance overall, and is much faster to compute.
    """
    q_norm = (q * q).sum(axis=1)
    p_norm = (p * p).sum(axis=1)
    tolerance = 1e-12 * (q_norm + p_norm.max(initial=0))
    left = np.column_stack([-2 * q, np.ones(len(q))])
    right = np.vstack([p.T, p_norm])
    batch_size = max(1, _BLOCK_CELLS // max(len(p), 1))
    pairs = []
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(q), batch_size)
    ):
        partial_sq_dist = left[rows] @ right
        bound = radius[rows] ** 2 - q_norm[rows]
        if len(p) > k:
            n_groups = min(len(p), _GROUPS_PER_NEIGHBOR * k)
            minima = (
                partial_sq_dist[:, len(p) % n_groups :]
                .reshape(len(bound), -1, n_groups)
                .min(axis=1)
            )
            bound = np.minimum(bound, np.partition(minima, k - 1, axis=1)[:, k - 1])
        candidate_idx = np.flatnonzero(
            partial_sq_dist <= (bound + tolerance[rows])[:, None]
        )
        pairs.append(candidate_idx + rows.start * len(p))
    return np.divmod(np.concatenate(pairs), max(len(p), 1))


@dataclass(frozen=True)
class NeighborIndex:
    """Training rows partitioned by region, either network-wide or per station (``by_station``)."""

    regions: RegionPartitioner
    points: DataFrame
    by_station: bool

    @classmethod
    def build(cls, train_df: DataFrame, k: int, *, by_station: bool) -> NeighborIndex:
        """Build an index for searches of up to ``k`` neighbours.

        Only the first ``k`` rows with identical features can be returned, so the rest are dropped.
        """
        rows = train_df.withColumn(PART, cls._part(by_station))
        hashed_df = rows.withColumn("digest", F.xxhash64(PART, VECTOR_COL))
        # Count hashes first so that full rows are shuffled only for heavily duplicated vectors.
        counts_df = hashed_df.groupBy("digest").count()
        hot_keys_df = broadcast_if_small(
            materialize(counts_df.filter(F.col("count") > k))
        )
        duplicates_df, rest_df = (
            hashed_df.join(hot_keys_df, "digest", how) for how in ("semi", "anti")
        )
        capped_df = top_rows(duplicates_df, ["digest", PART, VECTOR_COL], KEY_COLS, k)
        points = materialize(
            rest_df.select(rows.columns).union(capped_df.select(rows.columns))
        )
        max_points = NEIGHBOR_REGION_ROWS.of(train_df.sparkSession)
        partitioner = RegionPartitioner.divide(points, max_points)
        return cls(partitioner, partitioner.locate(points), by_station)

    @staticmethod
    def _part(by_station: bool) -> Column:
        return F.col(STATION_COL) if by_station else F.lit(0).cast("bigint")

    def search(self, rows: DataFrame, k: int, radius_factor: float = 1.0) -> DataFrame:
        """Replace each row's feature vector with up to ``k`` nearest training rows.

        A ``radius_factor`` below 1 searches fewer regions. A neighbour may then be missed, but only
        if it is at least ``radius_factor`` times as far away as the last one returned.
        """
        queries = rows.withColumns(
            {PART: self._part(self.by_station), "radius": F.lit(math.inf)}
        )
        result_df = self._search_regions(self.regions.locate(queries), k)
        if self.regions.tiers:
            result_df = materialize(result_df)
            merged = F.slice(F.sort_array(F.concat(NEIGHBORS_COL, "abroad")), 1, k)
            result_df = result_df.join(
                self._search_abroad(result_df, k, radius_factor), list(KEY_COLS), "left"
            )
            result_df = result_df.withColumn(
                NEIGHBORS_COL, F.coalesce(merged, NEIGHBORS_COL)
            )
        return result_df.select(*rows.drop(VECTOR_COL).columns, NEIGHBORS_COL)

    def _search_abroad(
        self, local_matches_df: DataFrame, k: int, radius_factor: float
    ) -> DataFrame:
        """Return each row's top ``k`` from other regions, within its ``k``-th local distance."""
        radius = F.coalesce(
            F.get(NEIGHBORS_COL, k - 1)["distance"], F.lit(math.inf)
        ).alias("radius")
        non_root_df = local_matches_df.filter(F.col(REGION) != ROOT_REGION)
        queries = non_root_df.select(
            *KEY_COLS, VECTOR_COL, PART, F.col(REGION).alias("home"), radius
        )
        probes_df = self.regions.within(
            queries, F.col("radius") * (radius_factor + 1e-12)
        )
        cross_region_df = probes_df.filter(F.col(REGION) != F.col("home")).drop("home")
        matches_df = self._search_regions(
            materialize(self._promising(cross_region_df)), k, KEY_COLS
        )
        candidates_df = matches_df.select(
            *KEY_COLS, F.explode(NEIGHBORS_COL).alias("candidate")
        )
        # Put the timestamp first in the key so sorting stays fast when one station dominates.
        order_cols = [f"candidate.{name}" for name in ("distance", *KEY_COLS)]
        top_k_df = top_rows(candidates_df, ["ts", STATION_COL], order_cols, k)
        return top_k_df.groupBy(*KEY_COLS).agg(
            F.collect_list("candidate").alias("abroad")
        )

    def _promising(self, probes_df: DataFrame) -> DataFrame:
        """Keep the (query, region) pairs whose radius intersects the region's bounding box.

        The box covers only the region's points, so it is much smaller than the region itself, which
        is unbounded along every feature that was not split.
        """
        low, high = (
            F.array(*map(agg_fn, feature_vector_columns())) for agg_fn in (F.min, F.max)
        )
        grouped = self.points.filter(F.col(REGION) != ROOT_REGION).groupBy(
            *REGION_KEY_COLS
        )
        bounds_df = materialize(grouped.agg(low.alias("low"), high.alias("high")))
        gaps = (
            f"greatest(low[{i}] - {VECTOR_COL}[{i}], {VECTOR_COL}[{i}] - high[{i}], 0)"
            for i in range(len(FEATURE_COLS))
        )
        distance = F.sqrt(F.expr(" + ".join(f"{gap} * {gap}" for gap in gaps)))
        joined_df = probes_df.join(broadcast_if_small(bounds_df), REGION_KEY_COLS)
        return joined_df.filter(distance <= F.col("radius") * (1 + 1e-9)).select(
            probes_df.columns
        )

    def _search_regions(
        self, queries: DataFrame, k: int, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_cols`` (all columns by default) and each row's neighbours in its region."""
        keep_cols, neighbors_type = list(keep_cols or queries.columns), ArrayType(
            StructType.fromDDL(_NEIGHBOR_FIELDS)
        )

        def search_region(region_queries: pa.Table, points: pa.Table) -> pa.Table:
            return _find_nearest_neighbors(k, region_queries, points).select(
                [*keep_cols, NEIGHBORS_COL]
            )

        schema = extend_schema(queries.select(keep_cols), NEIGHBORS_COL, neighbors_type)
        return by_region(queries, self.points, search_region, schema)


def mean_neighbor_label(k: int) -> Column:
    """Return the mean AQI of the first ``k`` neighbours, or null if there are none."""
    labels = F.slice(F.col(NEIGHBORS_COL)[LABEL_COL], 1, k)
    total = F.aggregate(labels, F.lit(0.0), lambda acc, label: acc + label)
    return F.try_divide(total, F.least(F.size(NEIGHBORS_COL), F.lit(k)))


@dataclass(frozen=True)
class NeighborSettings:
    """The number of neighbours to average."""

    k: int


@dataclass(frozen=True)
class NearestNeighbors:
    """Per-station k-NN regressor. Predicts ``fallback`` for stations with no training rows."""

    sizes: Sequence[int]
    index: NeighborIndex
    fallback: float

    @classmethod
    def fit(
        cls, data: TrainingData, grid: Sequence[NeighborSettings]
    ) -> NearestNeighbors:
        k_values = [settings.k for settings in grid]
        index = NeighborIndex.build(data.train, max(k_values), by_station=True)
        return cls(k_values, index, data.label_mean)

    def predict(self, rows: DataFrame) -> DataFrame:
        means = [
            F.coalesce(mean_neighbor_label(k), F.lit(self.fallback)) for k in self.sizes
        ]
        neighbors_df = self.index.search(rows, max(self.sizes))
        return neighbors_df.withColumn(PREDICTIONS_COL, F.array(*means)).drop(
            NEIGHBORS_COL
        )

    def save(self, folder: str, config: int) -> dict[str, Any]:
        self.index.points.write.parquet(f"{folder}/points")
        n_tiers = self.index.regions.save(folder)
        return {"k": self.sizes[config], "fallback": self.fallback, "tiers": n_tiers}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> NearestNeighbors:
        partitioner = RegionPartitioner.load(spark, folder, state["tiers"])
        index = NeighborIndex(
            partitioner, spark.read.parquet(f"{folder}/points"), by_station=True
        )
        return cls([state["k"]], index, state["fallback"])
