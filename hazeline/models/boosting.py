"""Gradient-boosted regression trees with squared error, fitted as one ensemble on all training rows.

Rows stay in their partitions, along with their binned features and residuals. Each pass aggregates
residual histograms per leaf and bin across all partitions, growing a tree by one level. All
configurations share each pass. The data is range-partitioned by label, so a partition reaches only
some of the leaves and reports sums for those only.

Building trees sequentially takes one pass per level per tree. Training is therefore pipelined: a
tree starts while earlier ones are still growing, and each pass completes one. Its upper splits use
stale residuals that omit a few trees. Its final splits and all its values are fitted to the
residuals of all earlier trees, so every tree reduces the training error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hazeline.models.base import predict_in_batches
from hazeline.models.data import TrainingData
from hazeline.models.passes import (
    Block,
    Shards,
    coalesce_blocks,
    cache_shards_by_label,
    quantize_for_sum,
)
from hazeline.models.splitting import packed_split_gains
from hazeline.models.trees import (
    NODE_DTYPE,
    TreeTraverser,
    as_single,
    compute_split_thresholds,
    create_leaves,
    split_leaves,
)
from hazeline.sources.folders import IterationCheckpoint, create_file, read_file

# Maximum number of bins per feature.
MAX_BINS = 128
# Passes between residual checkpoints. In between, tasks apply the newly finished trees on the fly.
PASSES_PER_CHECKPOINT = 16


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters: number of trees, learning rate and maximum depth.

    Without ``overlap``, trees are built sequentially, taking ``max_depth`` times as many passes.
    """

    trees: int
    learning_rate: float
    max_depth: int
    overlap: bool = True


@dataclass(frozen=True)
class _Bins:
    """The feature index and upper edge of each bin, indexed globally across all features."""

    feature: np.ndarray
    edge: np.ndarray

    @classmethod
    def of(cls, shards: Shards) -> _Bins:
        """Build approximate quantile bins from the counts of all values rounded to float16."""
        codes = np.arange(2**16, dtype=np.uint16)

        def count_values(block: Block) -> np.ndarray:
            rounded = np.clip(block.x.T, -6e4, 6e4).astype(np.float16).view(np.uint16)
            return np.concatenate(
                [np.bincount(column, minlength=len(codes)) for column in rounded]
            )

        values = codes.view(np.float16).astype(np.float32)
        edges = []
        for counts in shards.sum(count_values).reshape(-1, len(codes)):
            distinct, inverse = np.unique(values[counts > 0], return_inverse=True)
            cum_counts = np.cumsum(np.bincount(inverse, counts[counts > 0]))
            bin_ends = np.arange(len(distinct))
            if len(distinct) > MAX_BINS:
                bin_ends = np.unique(
                    np.searchsorted(
                        cum_counts, np.linspace(0, cum_counts[-1], MAX_BINS)
                    )
                )
            edges.append(
                np.append(
                    compute_split_thresholds(
                        distinct[bin_ends[:-1]], distinct[bin_ends[:-1] + 1]
                    ),
                    np.inf,
                )
            )
        return cls(
            np.repeat(np.arange(len(edges)), list(map(len, edges))),
            np.concatenate(edges),
        )

    def numbers(self, x: np.ndarray) -> np.ndarray:
        """Return the global bin index of each value."""
        binned_columns = []
        for feature, values in enumerate(as_single(x).T):
            bin_ids = np.flatnonzero(self.feature == feature)
            binned_columns.append(
                bin_ids[0] + np.searchsorted(self.edge[bin_ids], values)
            )
        return np.column_stack(binned_columns).astype(np.uint16)


def _sum_tree_predictions(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    traverser = TreeTraverser(nodes)
    values = nodes["value"].astype(float)
    total = np.zeros(len(x))
    for _, leaf_ids in traverser.leaves(range(len(traverser.roots)), x):
        total += values[leaf_ids]
    return total


def _concat_trees(trees: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([create_leaves([]), *trees])


def _after(finished: Sequence[np.ndarray], block: Block) -> Block:
    """Update a binned block's residuals by applying each configuration's ``finished`` trees."""
    predictions = [_sum_tree_predictions(nodes, block.x) for nodes in finished]
    return block._replace(y=block.y - np.column_stack(predictions))


def _build_histograms(
    n_bins: int,
    finished: Sequence[np.ndarray],
    growing: Sequence[Sequence[np.ndarray]],
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    """Compute the residual sum and row count per leaf and bin of the growing trees.

    All blocks of a shard accumulate into one array, which is far larger than any single block.
    """
    trees, length = [], 0
    for config, config_trees in enumerate(growing):
        for nodes in config_trees:
            ends = length + np.cumsum(nodes["child"] == 0) * n_bins
            trees.append(
                (
                    config,
                    TreeTraverser(nodes, stride=nodes["depth"].max()),
                    ends - n_bins,
                )
            )
            length = ends[-1]
    histograms = np.zeros(length, complex)
    for block in blocks:
        bins = block.x.T.astype(int, "C")
        packed_residuals = _after(finished, block).y.T.copy() + 1j
        for config, traverser, leaf_offsets in trees:
            ((_, leaf_ids),) = traverser.leaves([0], block.x)
            start = leaf_offsets[leaf_ids]
            for bin_ids in bins:
                np.add.at(histograms, start + bin_ids, packed_residuals[config])
    yield histograms.view(float)


@dataclass
class _BoostingState:
    """One configuration's trees, with bin indices as thresholds. Growing trees track their level."""

    settings: BoostingSettings
    finished: list[np.ndarray] = field(default_factory=list)
    growing: list[tuple[int, np.ndarray]] = field(
        default_factory=lambda: [(0, create_leaves([0]))]
    )

    def deepen(self, histograms: np.ndarray, bins: _Bins) -> np.ndarray:
        """Split the growing trees' leaves using the leading ``histograms`` and return the rest."""
        growing, self.growing = self.growing, []
        for level, nodes in growing:
            leaves = np.flatnonzero(nodes["child"] == 0)
            tree_histograms, histograms = np.split(histograms, [len(leaves)])
            nodes = self._cut(nodes, leaves, tree_histograms, bins)
            if level + 1 < self.settings.max_depth:
                self.growing.append((level + 1, nodes))
            else:
                self.finished.append(nodes)
        all_trees_started = (
            len(self.finished) + len(self.growing) >= self.settings.trees
        )
        if not all_trees_started and (self.settings.overlap or not self.growing):
            self.growing.append((0, create_leaves([0])))
        return histograms

    def _cut(
        self, nodes: np.ndarray, leaves: np.ndarray, sums: np.ndarray, bins: _Bins
    ) -> np.ndarray:
        leaf_sums = sums[:, bins.feature == 0].sum(axis=1, keepdims=True)
        # Each feature's bins sum to the leaf total, so subtracting it resets the cumulative sum.
        sums[:, np.flatnonzero(np.diff(bins.feature)) + 1] -= leaf_sums
        gains = packed_split_gains(
            sums.cumsum(axis=1, out=sums),
            leaf_sums.real / leaf_sums.imag,
            leaf_sums.imag,
        )
        to_split = np.flatnonzero(gains.max(axis=1) > 0)
        best_bins = gains.argmax(axis=1)[to_split]
        child_sums = np.column_stack(
            [
                sums[to_split, best_bins],
                leaf_sums[to_split, 0] - sums[to_split, best_bins],
            ]
        )
        new_tree = split_leaves(
            nodes, leaves[to_split], bins.feature[best_bins], best_bins
        )
        node_ids = np.r_[leaves, len(nodes) : len(new_tree)]
        totals = np.append(leaf_sums, child_sums)
        new_tree["value"][node_ids] = quantize_for_sum(
            self.settings.learning_rate * totals.real / totals.imag
        )
        return new_tree


def _boost(
    shards: Shards, bins: _Bins, start: float, sequences: Sequence[_BoostingState]
) -> None:
    def bin_blocks(blocks: Iterator[Block]) -> Iterator[Block]:
        for x, y, draws in coalesce_blocks(blocks):
            yield Block(
                bins.numbers(x), quantize_for_sum(y)[:, None] - start, draws[:0]
            )

    def get_unapplied_trees(counts: Sequence[int]) -> list[np.ndarray]:
        return [
            _concat_trees(state.finished[count:])
            for state, count in zip(sequences, counts)
        ]

    residuals = shards.map(bin_blocks)
    with IterationCheckpoint() as checkpoint:
        while any(state.growing for state in sequences):
            checkpointed = Shards(checkpoint.write(residuals), shards.count)
            n_applied = [len(state.finished) for state in sequences]
            for _ in range(PASSES_PER_CHECKPOINT):
                growing = [[nodes for _, nodes in state.growing] for state in sequences]
                if any(map(len, growing)):
                    histogram_fn = partial(
                        _build_histograms,
                        len(bins.edge),
                        get_unapplied_trees(n_applied),
                        growing,
                    )
                    histograms = (
                        checkpointed.fold(histogram_fn)
                        .view(complex)
                        .reshape(-1, len(bins.edge))
                    )
                    for state in sequences:
                        histograms = state.deepen(histograms, bins)
            residuals = checkpointed.map(
                partial(map, partial(_after, get_unapplied_trees(n_applied)))
            )


@dataclass(frozen=True)
class BoostedTrees:
    """The mean label and each configuration's trees. Model size is bounded by the settings alone."""

    start: float
    trees: Sequence[np.ndarray]

    @classmethod
    def fit(cls, data: TrainingData, grid: Sequence[BoostingSettings]) -> BoostedTrees:
        start = float(quantize_for_sum(data.label_mean))
        states = list(map(_BoostingState, grid))
        with cache_shards_by_label(
            data.train, data.train_rows, precision=np.float64
        ) as shards:
            bins = _Bins.of(shards)
            _boost(shards, bins, start, states)
        trees = [_concat_trees(state.finished) for state in states]
        for nodes in trees:
            split_ids = np.flatnonzero(nodes["child"])
            nodes["threshold"][split_ids] = bins.edge[
                nodes["threshold"][split_ids].astype(int)
            ]
        return cls(start, trees)

    def predict(self, rows: DataFrame) -> DataFrame:
        start, trees = self.start, self.trees

        def predict_batch(x: np.ndarray) -> np.ndarray:
            return start + np.column_stack(
                [_sum_tree_predictions(nodes, as_single(x)) for nodes in trees]
            )

        return predict_in_batches(rows, predict_batch)

    def save(self, folder: str, config: int) -> dict[str, Any]:
        create_file(
            SparkSession.active(), f"{folder}/trees", self.trees[config].tobytes()
        )
        return {"start": self.start}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> BoostedTrees:
        return cls(
            state["start"],
            [np.frombuffer(read_file(spark, f"{folder}/trees"), NODE_DTYPE)],
        )
