"""Random forests and extremely randomised trees, trained network-wide or per station."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import FEATURE_COLS, STATION_COL
from hazeline.functions.numeric import clip
from hazeline.models.base import (
    DOUBLE_ARRAY_TYPE,
    PREDICTIONS_COL,
    from_matrix,
    predict_in_batches,
    extend_schema,
    to_matrix,
)
from hazeline.models.data import VECTOR_COL, TrainingData
from hazeline.models.growth import (
    SUBTREE_SCHEMA,
    NO_SUBTREE_GROUP,
    grow_forest,
    iter_subtree_group_rows,
)
from hazeline.models.passes import Block, add_sampling_hash
from hazeline.models.regions import (
    PART,
    REGION_KEY_COLS,
    REGION,
    ROOT_REGION,
    by_region,
    spread,
)
from hazeline.models.splitting import CACHED_ROWS, LocalNodeRows, SplitRule, as_columns
from hazeline.models.trees import (
    NODE_DTYPE,
    TreeTraverser,
    as_single,
    compress,
    decompress,
    attach_subtrees,
    prune,
    get_pruned_values,
)
from hazeline.session import BROADCAST_BYTES, TREE_NODE_ROWS
from hazeline.sources.folders import create_file, materialize, read_file
from hazeline.sources.sizes import broadcast_if_small, get_size_in_bytes
from hazeline.sources.tables import create_local_dataframe

# A small station's trees are grown in batches of up to about this many rows in total.
_BATCH_ROWS = 32_768
# Each station has one compressed forest per configuration.
_STATION_SCHEMA = "station_id bigint, forests array<binary>"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters: tree count, maximum depth and minimum distinct rows to split a node."""

    trees: int
    max_depth: int
    min_split: int = 2


def _build_split_rule(grid: Sequence[ForestSettings], random_cuts: bool) -> SplitRule:
    """Build a rule that grows each tree once, far enough to derive every configuration by pruning."""
    configs_by_tree = [
        [s for s in grid if tree < s.trees]
        for tree in range(max(s.trees for s in grid))
    ]
    max_depths = np.array(
        [max(s.max_depth for s in configs) for configs in configs_by_tree]
    )
    min_splits = np.array(
        [min(s.min_split for s in configs) for configs in configs_by_tree]
    )
    return SplitRule(
        max_depths, min_splits, np.arange(len(configs_by_tree)), random_cuts
    )


def _attach_subtrees(top: np.ndarray, subtrees: pa.Table) -> np.ndarray:
    nodes = (
        np.frombuffer(serialized.as_buffer(), NODE_DTYPE)
        for serialized in subtrees["nodes"]
    )
    return attach_subtrees(top, zip(subtrees["stems"].to_pylist(), nodes))


class _LeafAccumulator:
    """Sums leaf values over the given trees for each configuration, restricted to ``leaf_mask``."""

    def __init__(
        self,
        grid: Sequence[ForestSettings],
        nodes: np.ndarray,
        trees: Sequence[int] = (),
        leaf_mask: np.ndarray | bool = True,
    ):
        self.grid = grid
        self.descent = TreeTraverser(nodes)
        self.trees = trees or range(max(settings.trees for settings in grid))
        self.values = [
            get_pruned_values(nodes, s.max_depth, s.min_split) * leaf_mask for s in grid
        ]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.grid), len(x)))
        for start in range(0, len(x), CACHED_ROWS):
            chunk = slice(start, start + CACHED_ROWS)
            for tree, leaf_ids in self.descent.leaves(self.trees, as_single(x[chunk])):
                for total, settings, values in zip(
                    sums[:, chunk], self.grid, self.values
                ):
                    if tree < settings.trees:
                        total += values[leaf_ids]
        return sums.T


def _average_predictions(
    sums_df: DataFrame, grid: Sequence[ForestSettings], label_range: Sequence[float]
) -> DataFrame:
    def clipped_mean(config_index: int) -> Column:
        # Leaf values are single precision; any extra digits would only reflect summation order.
        mean = F.col(PREDICTIONS_COL)[config_index] / grid[config_index].trees
        return clip(mean.cast("float").cast("double"), *label_range)

    return sums_df.withColumn(
        PREDICTIONS_COL, F.array(*map(clipped_mean, range(len(grid))))
    )


def _append_predictions(inputs: pa.Table, predictions: pa.Array) -> pa.Table:
    return inputs.drop_columns([VECTOR_COL, *REGION_KEY_COLS]).append_column(
        PREDICTIONS_COL, predictions
    )


def _serialize_features(x: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a binary value, which Spark transfers far faster than an array."""
    offsets = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1] * x.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(x), [None, pa.py_buffer(offsets), pa.py_buffer(x)]
    )


def _deserialize_features(serialized: pa.ChunkedArray) -> np.ndarray:
    """Restore the float32 feature matrix encoded by :func:`_serialize_features`."""
    row_dtype = np.dtype((np.float32, len(FEATURE_COLS)))
    concatenated = pa.concat_arrays(
        serialized.cast(pa.binary(row_dtype.itemsize)).chunks
    )
    return np.frombuffer(concatenated.buffers()[1], row_dtype, len(concatenated))


def _assign_root_region(df: DataFrame, partition_col: str) -> DataFrame:
    return df.withColumns(
        {PART: F.col(partition_col).cast("bigint"), REGION: F.lit(ROOT_REGION)}
    )


def _prune_batches(
    settings: ForestSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unpruned = (
            np.frombuffer(serialized.as_buffer(), NODE_DTYPE)
            for serialized in batch["nodes"]
        )
        pruned = [
            prune(nodes, settings.max_depth, settings.min_split).tobytes()
            for nodes in unpruned
        ]
        yield batch.drop_columns("nodes").append_column(
            "nodes", pa.array(pruned, pa.binary())
        )


@dataclass(frozen=True)
class Forests:
    """Network-wide forests for a hyperparameter grid, stored as described in :mod:`.growth`."""

    grid: Sequence[ForestSettings]
    top: np.ndarray
    groves: np.ndarray
    crowns: DataFrame
    label_range: tuple[float, float]

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        grid: Sequence[ForestSettings],
        *,
        random_cuts: bool = False,
    ) -> Forests:
        """Fit trees on bootstrap samples or, with ``random_cuts``, extra-trees on all rows."""
        forest = grow_forest(
            data.train, data.train_rows, _build_split_rule(grid, random_cuts)
        )
        return cls(grid, *forest, data.label_range)

    def predict(self, df: DataFrame) -> DataFrame:
        """Predict by broadcasting the forest if it is small, or by shuffling rows to subtree groups."""
        if get_size_in_bytes(self.crowns) <= BROADCAST_BYTES.of(df.sparkSession):
            accumulator = _LeafAccumulator(
                self.grid, _attach_subtrees(self.top, self.crowns.toArrow())
            )
            return _average_predictions(
                predict_in_batches(df, accumulator), self.grid, self.label_range
            )
        partial_sums_df = self._votes_of_groves(df)
        sums = F.array(
            *(F.sum(F.col(PREDICTIONS_COL)[i]) for i in range(len(self.grid)))
        )
        sums_df = partial_sums_df.groupBy(df.drop(VECTOR_COL).columns).agg(
            sums.alias(PREDICTIONS_COL)
        )
        return _average_predictions(sums_df, self.grid, self.label_range)

    def _votes_of_groves(self, df: DataFrame) -> DataFrame:
        grid = self.grid
        top = self.top
        group_ids = self.groves

        def route_to_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            traverser = TreeTraverser(top)
            trees = range(max(settings.trees for settings in grid))
            for batch in batches:
                x = as_single(to_matrix(batch[VECTOR_COL]))
                serialized = batch.drop_columns(VECTOR_COL).append_column(
                    VECTOR_COL, _serialize_features(x)
                )
                tree_leaves = traverser.leaves(trees, x)
                assignments = (
                    (np.arange(len(batch)), group_ids[leaf_ids])
                    for _, leaf_ids in tree_leaves
                )
                for group_id, rows in iter_subtree_group_rows(assignments, len(batch)):
                    yield serialized.take(rows).append_column(
                        PART, pa.array(np.full(len(rows), group_id))
                    )

        def predict_group(inputs: pa.Table, subtrees: pa.Table) -> pa.Table:
            group_id = inputs[PART][0].as_py()
            nodes = _attach_subtrees(top, subtrees)
            leaf_mask = np.append(
                group_ids == group_id, np.ones(len(nodes) - len(top), bool)
            )
            trees = () if group_id == NO_SUBTREE_GROUP else subtrees["tree"].to_pylist()
            sums = _LeafAccumulator(grid, nodes, trees, leaf_mask)(
                _deserialize_features(inputs[VECTOR_COL])
            )
            return _append_predictions(inputs, from_matrix(sums))

        passthrough_ddl = df.drop(VECTOR_COL).schema.toNullable().toDDL()
        routed_df = df.mapInArrow(
            route_to_groups, f"{passthrough_ddl}, {VECTOR_COL} binary, {PART} bigint"
        )
        schema = extend_schema(df.drop(VECTOR_COL), PREDICTIONS_COL, DOUBLE_ARRAY_TYPE)
        return by_region(
            _assign_root_region(routed_df, PART),
            _assign_root_region(self.crowns, "grove"),
            predict_group,
            schema,
        )

    def save(self, path: str, config_index: int) -> dict[str, Any]:
        settings = self.grid[config_index]
        spark = self.crowns.sparkSession
        subtrees_df = self.crowns.filter(F.col("tree") < settings.trees)
        subtrees_df.mapInArrow(
            partial(_prune_batches, settings), SUBTREE_SCHEMA
        ).write.parquet(f"{path}/crowns")
        create_file(spark, f"{path}/top", self.top.tobytes())
        create_file(spark, f"{path}/groves", self.groves.astype("<i4").tobytes())
        return {"settings": asdict(settings), "label_range": self.label_range}

    @classmethod
    def load(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Forests:
        return cls(
            [ForestSettings(**state["settings"])],
            np.frombuffer(read_file(spark, f"{path}/top"), NODE_DTYPE),
            np.frombuffer(read_file(spark, f"{path}/groves"), "<i4"),
            spark.read.schema(SUBTREE_SCHEMA).parquet(f"{path}/crowns"),
            tuple(state["label_range"]),
        )


def _prune_and_compress(
    grid: Sequence[ForestSettings], nodes: np.ndarray
) -> list[bytes]:
    return [compress(prune(nodes, s.max_depth, s.min_split), s.trees) for s in grid]


def _fit_station_forests(
    grid: Sequence[ForestSettings], rule: SplitRule, train_table: pa.Table
) -> pa.Table:
    block, node_arrays = Block.of(train_table), []
    columns = as_columns(block)
    rule = rule.for_draws(block.draws)
    for roots in np.array_split(
        rule.roots, len(rule.roots) * len(train_table) // _BATCH_ROWS + 1
    ):
        if len(roots):
            weights = rule.weights(roots["tree"], block.draws)
            tree_idx, row_idx = np.nonzero(weights)
            rows = LocalNodeRows(
                columns.take(row_idx, axis=1),
                weights[tree_idx, row_idx],
                np.bincount(tree_idx),
            )
            node_arrays.append(rule.grow(rows, roots)[0])
    forests = _prune_and_compress(grid, np.concatenate(node_arrays))
    return pa.table({STATION_COL: train_table[STATION_COL][:1], "forests": [forests]})


@dataclass(frozen=True)
class StationForests:
    """Per-station forests, stored as one DataFrame row per station. Intended for shallow trees."""

    grid: Sequence[ForestSettings]
    forests: DataFrame
    label_range: tuple[float, float]

    @classmethod
    def fit(cls, data: TrainingData, grid: Sequence[ForestSettings]) -> StationForests:
        """Fit each small station in a single task and each large one with distributed training."""
        spark = data.table.sparkSession
        rule = _build_split_rule(grid, random_cuts=False)
        counts_df = data.train.groupBy(STATION_COL).count()
        large_stations_df = materialize(
            counts_df.filter(F.col("count") > TREE_NODE_ROWS.of(spark))
        )
        small_train_df = add_sampling_hash(
            data.train.join(
                broadcast_if_small(large_stations_df), STATION_COL, "left_anti"
            )
        )
        forests_df = spread(small_train_df, [STATION_COL]).applyInArrow(
            lambda train_table: _fit_station_forests(grid, rule, train_table),
            _STATION_SCHEMA,
        )
        for station_id, n_rows in large_stations_df.toLocalIterator():
            top, _, subtrees_df = grow_forest(
                data.train.filter(F.col(STATION_COL) == station_id), n_rows, rule
            )
            record = {
                STATION_COL: station_id,
                "forests": _prune_and_compress(
                    grid, _attach_subtrees(top, subtrees_df.toArrow())
                ),
            }
            forests_df = forests_df.union(
                materialize(create_local_dataframe(spark, [record], _STATION_SCHEMA))
            )
        return cls(grid, forests_df, data.label_range)

    def predict(self, df: DataFrame) -> DataFrame:
        """Predict with each station's forest, returning null for stations with no training rows."""
        grid = self.grid

        def predict_station(inputs: pa.Table, forest: pa.Table) -> pa.Table:
            if not len(forest):
                return _append_predictions(
                    inputs, pa.nulls(len(inputs), pa.list_(pa.float64()))
                )
            x = to_matrix(inputs[VECTOR_COL])
            compressed = forest["forests"][0].as_py()
            sums = [
                _LeafAccumulator([settings], decompress(blob))(x)
                for settings, blob in zip(grid, compressed)
            ]
            return _append_predictions(inputs, from_matrix(np.hstack(sums)))

        schema = extend_schema(df.drop(VECTOR_COL), PREDICTIONS_COL, DOUBLE_ARRAY_TYPE)
        sums_df = by_region(
            _assign_root_region(df, STATION_COL),
            _assign_root_region(self.forests, STATION_COL),
            predict_station,
            schema,
        )
        return _average_predictions(sums_df, grid, self.label_range)

    def for_stations(self, *station_ids: int) -> StationForests:
        """Filter to the given stations. For a saved model, the predicate is pushed down to the scan."""
        return replace(
            self, forests=self.forests.filter(F.col(STATION_COL).isin(*station_ids))
        )

    def save(self, path: str, config_index: int) -> dict[str, Any]:
        selected_df = self.forests.withColumn(
            "forests", F.slice("forests", config_index + 1, 1)
        )
        selected_df.write.parquet(f"{path}/stations")
        return {
            "settings": asdict(self.grid[config_index]),
            "label_range": self.label_range,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> StationForests:
        forests_df = spark.read.schema(_STATION_SCHEMA).parquet(f"{path}/stations")
        return cls(
            [ForestSettings(**state["settings"])],
            forests_df,
            tuple(state["label_range"]),
        )
