"""Distributed training of tree ensembles.

Every tree starts at its own root with all rows. While a node is large, its rows stay in their
partitions and Spark aggregates their histograms, one level of all trees at a time (Panda et al.,
2009). These nodes form the upper levels (``top``). Once a node is small enough, it becomes a
subtree root (``stems``): its rows are shuffled to one task, which grows the subtree with the same
split rule. Subtrees are stored in a DataFrame, since a deep forest has more nodes than there are
rows. A shallow forest on a large dataset has no subtrees and skips that shuffle.

Rows with a label near their node's mean have little effect on the split, so large nodes use
partial histograms, which count those rows only for the two concentration features. Unless an upper
bound on the gain then rules out every other feature, the node's histogram is recomputed in full.
The resulting trees are the same either way.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.columns import FEATURE_COLS, LABEL_COL
from hazeline.models.passes import (
    PACKED_SCHEMA,
    Block,
    Shards,
    unpack_blocks,
    coalesce_blocks,
    pack,
    cache_shards_by_label,
    add_sampling_hash,
)
from hazeline.models.splitting import (
    CACHED_ROWS,
    SUFFICIENT_DRAWS,
    CandidateSplits,
    LocalNodeRows,
    Sampler,
    SplitRule,
    NodeStats,
    as_columns,
    gain_upper_bound,
    packed_split_gains,
)
from hazeline.models.trees import create_leaves, split_leaves
from hazeline.session import TREE_NODE_ROWS
from hazeline.sources.folders import materialize

# Each row holds one tree's subtrees within a subtree group (``grove``). One task grows each group.
SUBTREE_SCHEMA = "grove bigint, tree bigint, stems array<bigint>, nodes binary"
# Group ID for upper-level leaves that are not subtree roots.
NO_SUBTREE_GROUP = -1
# The upper levels are sent to every task, so their size is capped. The row threshold for subtrees
# is raised to stay within that cap, but only up to the row limit for one subtree group.
MAX_TOP_NODES, MAX_GROVE_ROWS = 2**21, 2**21
# A forest limited to this many nodes uses no subtrees once there are rows for this many of them:
# its few aggregation passes then cost less than shuffling every row to the groups of all trees.
_SHALLOW_NODES, _SHALLOW_STEMS = 2**18, 8
# Batch size for routing rows to subtree groups.
_SHUFFLE_BATCH_ROWS = 2**16
# Rows per tile: a run of adjacent rows routed down a tree as a unit until a split divides it.
_TILE_ROWS = 64
# The tile count up to which reading is cheaper than tracking, and the tiles read per batch.
_FEW_TILES, _CACHED_TILES = 32, 192
# Limits for bundling low-cardinality features: values per feature and combinations per bundle.
_FEW_VALUES, _COMBINATIONS = 128, 2**12
# Minimum rows in a node for lookup tables to outweigh the cost of zeroing and reducing them.
_LOOKUP_TABLE_ROWS = 2**12
# A tree's nodes with fewer rows than this in a shard are aggregated in one batch.
_BATCHED_ROWS = 2**11
# Record width and number of records laid side by side for efficient NumPy vectorization.
_LANES, _ROWS_ABREAST = 8, 128
# Approximate minimum and maximum number of nodes whose histograms one task merges.
_NODES_PER_TASK = 256, 4_096
# Minimum rows for partial histograms to pay off: per forest level, per node, and per node shard.
_SKIMMED_LEVEL = 2**26
_SKIMMED_NODE = 2**13
_SKIMMED_SHARE = 2**12
# Label radius around a node's mean for partial histograms, as a multiple of sqrt(parent's gain).
_LABEL_RADIUS_FACTOR = 0.8

_EMPTY_INDICES = np.zeros(0, int)
_BEST_SPLIT_SCHEMA = "node long, feature long, cut long, lighter long, gain double"
_SUM_FIELDS = ("size", "weight", "total")
_LOWS, _HIGHS = (
    [f"{side}_{name}" for name in (*FEATURE_COLS, LABEL_COL)]
    for side in ("low", "high")
)

# Row indices within a shard and their sample weights for one tree.
_RowSelection = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Frontier:
    """A subset of the upper-level leaves, in ascending order, with the tree ID of each."""

    rule: SplitRule
    top: np.ndarray
    leaves: np.ndarray
    trees: np.ndarray

    @cached_property
    def _is_on_the_way(self) -> np.ndarray:
        """Mask over ``top`` marking the frontier leaves and their ancestors."""
        mask = np.bincount(self.leaves, minlength=len(self.top)) > 0
        parents = np.flatnonzero(self.top["child"])
        left = parents + self.top["child"][parents]
        for _ in range(self.top["depth"].max()):
            mask[parents] = mask[left] | mask[left + 1]
        return mask

    def shares(self, shard: _Shard) -> Iterator[dict[int, _NodeShard]]:
        """Route the shard's rows down each tree and yield them keyed by index into ``leaves``."""
        on_path = self._is_on_the_way
        child, feature, threshold = (
            self.top[name] for name in ("child", "feature", "threshold")
        )
        for tree in np.unique(self.trees):
            stack = [(tree, _NodeShard.of_root(shard, self.rule.sample(tree)))]
            node_shards = {}
            while stack:
                node, node_shard = stack.pop()
                if (left := node + child[node]) > node:
                    children = enumerate(
                        node_shard.sides(feature[node], threshold[node]), left
                    )
                    stack += [
                        (idx, part)
                        for idx, part in children
                        if part.extent and on_path[idx]
                    ]
                elif node_shard.extent:
                    node_shards[int(self.leaves.searchsorted(node))] = node_shard
            if node_shards:
                yield dict(sorted(node_shards.items()))

    def held(self, shard: _Shard) -> Iterator[tuple[list[int], LocalNodeRows]]:
        """Yield, per tree, the indices of the leaves with rows in the shard, and those rows."""
        for node_shards in self.shares(shard):
            yield from _gather_node_rows(shard, node_shards)


def _pieces(values: np.ndarray, size: int = CACHED_ROWS) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


class _FeatureBundle(NamedTuple):
    """Low-cardinality features, their distinct ``values``, and each row's combination code."""

    features: list[int]
    values: list[np.ndarray]
    codes: np.ndarray

    @property
    def size(self) -> int:
        return math.prod(map(len, self.values))

    def joined(self, feature: int, encoded: pa.DictionaryArray) -> _FeatureBundle:
        codes = encoded.indices.to_numpy().astype(np.uint16) * self.size + self.codes
        values = encoded.dictionary.to_numpy()
        return _FeatureBundle([feature, *self.features], [values, *self.values], codes)

    def fold(
        self, table: np.ndarray, splits: CandidateSplits, hist: np.ndarray
    ) -> None:
        """Accumulate a ``table`` of per-combination sums into a single node's histogram."""
        for feature, values in zip(self.features, self.values):
            table = table.reshape(len(values), -1)
            by_value = table.sum(axis=1)
            table = table.sum(axis=0)
            (present,) = by_value.nonzero()
            bins = splits.cells(feature, len(present), values[present])
            np.add.at(hist[feature], bins, by_value[present])


class _HistogramLayout:
    """A shard's rows, laid out to minimize histogram updates per row.

    Low-cardinality features are counted in bundles, and the rest are binned in pairs. Paired
    features are stored row-major with the label last, so a row costs one memory read rather than
    one per column.
    """

    def __init__(self, columns: np.ndarray):
        self.combinations = self._combine(columns[:-1])
        bundled = [
            feature for bundle in self.combinations for feature in bundle.features
        ]
        unbundled = np.setdiff1d(np.arange(len(columns) - 1), bundled)
        self.pairs = np.resize(unbundled, (2, math.ceil(len(unbundled) / 2))).T
        self.n_spare = _LANES - self.pairs.size % _LANES
        lanes = [*self.pairs.flat, *[-1] * self.n_spare]
        self.records = np.empty((columns.shape[1], len(lanes)), np.float32)
        for records, rows in zip(_pieces(self.records), _pieces(columns.T)):
            records[:] = rows[:, lanes]

    @staticmethod
    def _combine(features: np.ndarray) -> list[_FeatureBundle]:
        encoded, bundles = {}, []
        for feature, column in enumerate(features):
            # A strided sample cheaply rules out most high-cardinality features.
            if len(np.unique(column[::_TILE_ROWS])) <= _FEW_VALUES:
                encoded[feature] = pa.array(column).dictionary_encode()
        for n_values, feature in sorted(
            (len(arr.dictionary), f) for f, arr in encoded.items()
        ):
            if n_values <= _FEW_VALUES:
                if not bundles or bundles[-1].size * n_values > _COMBINATIONS:
                    bundles.append(_FeatureBundle([], [], np.zeros(1, np.uint16)))
                bundles[-1] = bundles[-1].joined(feature, encoded[feature])
        return bundles

    def histogram(
        self, splits: CandidateSplits, chunks: Iterator[_RowSelection]
    ) -> np.ndarray:
        """Compute the equivalent of :meth:`CandidateSplits.histogram` for a single node's rows."""
        n_bins = int(splits.count[0]) + 1
        complex_zeros = partial(np.zeros, dtype=complex)
        pair_hists = complex_zeros((len(self.pairs), n_bins**2))
        tables = [complex_zeros(bundle.size) for bundle in self.combinations]
        lane_params = np.zeros((3, self.records.shape[1]), np.float32)
        lane_params[:, : -self.n_spare] = [
            param[self.pairs.ravel(), 0] for param in splits[1:]
        ]
        low, scale, shift = np.tile(lane_params, _ROWS_ABREAST)
        for rows, weights in chunks:
            padded = np.concatenate([rows, rows[:1].repeat(-len(rows) % _ROWS_ABREAST)])
            records = self.records.take(padded, axis=0, mode="wrap")
            terms = np.empty(len(rows), complex)
            terms.imag = weights
            np.multiply(records[: len(rows), -1], terms.imag, out=terms.real)
            scaled = records.reshape(-1, len(low))
            scaled -= low
            scaled *= scale
            scaled += shift
            # Read two one-byte bin indices as one uint16, then convert it to base ``n_bins``.
            bins = records[: len(rows)].astype(np.uint8).view("<u2")
            bins -= (bins >> 8) * (2**8 - n_bins)
            for pair_hist, pair_bins in zip(pair_hists, bins.T):
                np.add.at(pair_hist, pair_bins.astype(int), terms)
            for table, bundle in zip(tables, self.combinations):
                np.add.at(
                    table, bundle.codes.take(rows, mode="wrap").astype(int), terms
                )
        hist = complex_zeros((len(splits.low), n_bins))
        pair_hists = pair_hists.reshape(-1, n_bins, n_bins)
        hist[self.pairs[:, 0]], hist[self.pairs[:, 1]] = pair_hists.sum(
            axis=1
        ), pair_hists.sum(axis=2)
        for table, bundle in zip(tables, self.combinations):
            bundle.fold(table, splits, hist)
        return hist


class _Shard:
    """One task's rows in columnar form, with min/max statistics per tile."""

    def __init__(self, blocks: Sequence[Block]):
        self.columns = np.hstack(list(map(as_columns, blocks)))
        self.draws = np.concatenate([block.draws for block in blocks])
        n_tiles = len(self.draws) // _TILE_ROWS
        starts = np.arange(0, len(self.draws), _TILE_ROWS)
        self.tiled_draws = self.draws[: n_tiles * _TILE_ROWS].reshape(
            n_tiles, _TILE_ROWS
        )
        self.lows = np.minimum.reduceat(self.columns, starts, axis=1)
        self.highs = np.maximum.reduceat(self.columns, starts, axis=1)
        self.low, self.high = self.lows.min(axis=1), self.highs.max(axis=1)
        self.is_rising = [(column[:-1] <= column[1:]).all() for column in self.columns]

    @cached_property
    def bounds(self) -> np.ndarray:
        """Per-tile minima and negated maxima, so both can be reduced with a minimum."""
        return np.vstack([self.lows, -self.highs])

    @cached_property
    def tally(self) -> _HistogramLayout:
        return _HistogramLayout(self.columns)

    def sides(
        self, rows: np.ndarray, feature: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the sorted indices ``rows`` into those at or below the threshold and the rest."""
        column = self.columns[feature]
        if self.is_rising[feature]:
            n_left = rows.searchsorted(column.searchsorted(threshold, "right"))
            return rows[:n_left], rows[n_left:]
        is_right = column.take(rows, mode="wrap") > threshold
        return rows.compress(~is_right), rows.compress(is_right)


class _NodeShard(NamedTuple):
    """One node's data in a shard: individual ``rows``, plus the rows sampled from whole ``tiles``.

    Both index arrays are sorted. ``weights`` has an entry for every row of the shard, but is only
    populated for individual rows. A tile's weights are sampled lazily on read, so unread tiles
    cost almost nothing.
    """

    shard: _Shard
    weights: np.ndarray
    rows: np.ndarray
    tiles: np.ndarray = _EMPTY_INDICES
    sample: Sampler | None = None

    @classmethod
    def of_root(cls, shard: _Shard, sampler: Sampler) -> _NodeShard:
        weights = np.empty(len(shard.draws), np.uint8)
        n_tiled = shard.tiled_draws.size
        weights[n_tiled:] = sampler(shard.draws[n_tiled:])
        untiled_rows = n_tiled + np.flatnonzero(weights[n_tiled:])
        return cls(
            shard, weights, untiled_rows, np.arange(len(shard.tiled_draws)), sampler
        )

    @property
    def extent(self) -> int:
        """Upper bound on the row count."""
        return len(self.rows) + len(self.tiles) * _TILE_ROWS

    def sides(self, feature: int, threshold: float) -> list[_NodeShard]:
        """Split into two children, expanding tiles if they span the threshold or few remain."""
        shard, weights, rows, tiles, sampler = self
        if shard.high[feature] <= threshold:
            return [self, _NodeShard(shard, weights, _EMPTY_INDICES)]
        if shard.low[feature] > threshold:
            return [_NodeShard(shard, weights, _EMPTY_INDICES), self]
        left = right = _EMPTY_INDICES
        if len(tiles) > _FEW_TILES:
            is_left = shard.highs[feature][tiles] <= threshold
            is_right = shard.lows[feature][tiles] > threshold
            left = tiles[is_left]
            right = tiles[is_right]
            tiles = tiles[is_left == is_right]
        if len(tiles):
            expanded = list(map(self._read, _pieces(tiles, _CACHED_TILES)))
            for indices, chunk_weights in expanded:
                weights[indices] = chunk_weights
            rows = np.concatenate([rows, *(indices for indices, _ in expanded)])
            rows.sort(kind="stable")
        children = zip(shard.sides(rows, feature, threshold), (left, right))
        return [_NodeShard(shard, weights, *indices, sampler) for indices in children]

    def taken(self, tiles: np.ndarray) -> _RowSelection:
        """Return the individual rows followed by those sampled from ``tiles``, with weights."""
        untiled = self.rows, self.weights.take(self.rows, mode="wrap")
        parts = zip(untiled, *map(self._read, _pieces(tiles, _CACHED_TILES)))
        return tuple(map(np.concatenate, parts)) if len(tiles) else untiled

    def summary(self, with_sums: bool = True) -> np.ndarray:
        """Return the :class:`NodeStats` fields as a flat array. Sums are 0 unless ``with_sums``."""
        sums = np.zeros(len(_SUM_FIELDS))
        labels = self.shard.columns[-1]
        for rows, counts in self._in_pieces(self.tiles) if with_sums else ():
            weights = counts.astype(float)
            sums += (
                len(rows),
                weights.sum(),
                (labels.take(rows, mode="wrap") * weights).sum(),
            )
        return np.concatenate([sums, *self._extremes()])

    def histogram(self, splits: CandidateSplits, node: int) -> np.ndarray:
        """Sum weighted labels (real part) and weights (imaginary part) per feature and bin."""
        chunks = self._in_pieces(self.tiles)
        if self.extent >= _LOOKUP_TABLE_ROWS:
            return self.shard.tally.histogram(splits.take([node]), chunks)
        return splits.histogram(node, self.extent, starmap(self._with_terms, chunks))

    def skim(
        self, splits: CandidateSplits, node: int, mean: float, reach: float
    ) -> tuple[np.ndarray, float]:
        """Compute a partial :meth:`histogram`.

        Tiles with labels within ``reach`` of the mean count only for the first two features. Also
        returns an upper bound on the weighted sum of their positive residuals (label minus mean).
        """
        low, high = (
            bound[-1][self.tiles] - mean
            for bound in (self.shard.lows, self.shard.highs)
        )
        is_near = (-reach < low) & (high < reach)
        if np.count_nonzero(is_near) * _TILE_ROWS < _SKIMMED_SHARE:
            return self.histogram(splits, node), 0.0
        hist = self._replace(tiles=self.tiles[~is_near]).histogram(splits, node)
        pair_hist, weights = self._square(self.tiles[is_near], splits, node)
        hist[:2] += pair_hist.sum(axis=1), pair_hist.sum(axis=0)
        return hist, (weights * high[is_near].clip(0)).sum()

    def _square(
        self, tiles: np.ndarray, splits: CandidateSplits, node: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tiles' joint histogram over the first two features, and each tile's weight.

        A tile that falls in a single bin of both features is added in one update.
        """
        shard = self.shard
        draws = self.shard.tiled_draws
        n_bins = int(splits.count[node]) + 1
        first, second, *_, labels = shard.columns[:, : draws.size].reshape(
            -1, *draws.shape
        )
        low, high = (
            splits.square_cells(node, *bound[:2, tiles])
            for bound in (shard.lows, shard.highs)
        )
        pair_hist = np.zeros(n_bins**2, complex)
        tile_sums = np.zeros(len(tiles), complex)
        single_bin = np.flatnonzero(low == high)
        multi_bin = np.flatnonzero(low != high)
        for chunk in chain(
            _pieces(single_bin, _CACHED_TILES), _pieces(multi_bin, _CACHED_TILES)
        ):
            read = partial(np.take, indices=tiles[chunk], axis=0)
            weights = self.sample(read(draws)).astype(float)
            totals = read(labels).astype(float)
            tile_sums.imag[chunk] = np.einsum("ij->i", weights)
            if low[chunk[0]] == high[chunk[0]]:
                tile_sums.real[chunk] = np.einsum("ij,ij->i", totals, weights)
                continue
            terms = np.empty(weights.shape, complex)
            terms.real, terms.imag = np.multiply(totals, weights, out=totals), weights
            bins = splits.square_cells(node, read(first), read(second))
            np.add.at(pair_hist, bins.ravel(), terms.ravel())
        np.add.at(pair_hist, low[single_bin], tile_sums[single_bin])
        return pair_hist.reshape(n_bins, n_bins), tile_sums.imag

    def _read(self, tiles: np.ndarray) -> _RowSelection:
        weights = self.sample(self.shard.tiled_draws.take(tiles, axis=0).ravel())
        (offsets,) = (weights > 0).nonzero()
        rows = ((tiles - np.arange(len(tiles))) * _TILE_ROWS).repeat(_TILE_ROWS)[
            offsets
        ]
        rows += offsets
        return rows, weights.take(offsets, mode="wrap")

    def _in_pieces(self, tiles: np.ndarray) -> Iterator[_RowSelection]:
        first = self.taken(tiles[:_FEW_TILES])
        rest = _pieces(tiles[_FEW_TILES:], _CACHED_TILES)
        return chain(zip(*map(_pieces, first)), map(self._read, rest))

    def _with_terms(
        self, rows: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        columns = self.shard.columns.take(rows, axis=1, mode="wrap")
        return columns[:-1], (columns[-1].astype(float) + 1j) * weights

    def _extremes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's min and max, reading the most extreme tiles first to prune others."""
        columns, tiles = self.shard.columns, self.tiles
        extrema = np.full(2 * len(columns), np.inf, np.float32)

        def update_extrema(rows: np.ndarray) -> None:
            if len(rows):
                values = columns.take(rows, axis=1, mode="wrap")
                np.minimum(
                    extrema,
                    np.concatenate([values.min(axis=1), -values.max(axis=1)]),
                    out=extrema,
                )

        while len(tiles) > _FEW_TILES:
            bounds = self.shard.bounds.take(tiles, axis=1, mode="wrap")
            is_read = np.zeros(len(tiles), bool)
            is_read[bounds.argmin(axis=1)] = True
            update_extrema(self._read(tiles[is_read])[0])
            tiles = tiles[(bounds < extrema[:, None]).any(axis=0) & ~is_read]
        for rows, _ in self._in_pieces(tiles):
            update_extrema(rows)
        return extrema[: len(columns)], -extrema[len(columns) :]


def _gather_node_rows(
    shard: _Shard, node_shards: dict[int, _NodeShard]
) -> Iterator[tuple[list[int], LocalNodeRows]]:
    """Yield the indices of the non-empty nodes, if any, together with their concatenated rows."""
    selections = ((idx, *part.taken(part.tiles)) for idx, part in node_shards.items())
    if non_empty := [
        (idx, rows, weights) for idx, rows, weights in selections if len(rows)
    ]:
        indices, rows, weights = zip(*non_empty)
        columns = shard.columns.take(np.concatenate(rows), axis=1, mode="wrap")
        sizes = np.array(list(map(len, rows)))
        yield list(indices), LocalNodeRows(columns, np.concatenate(weights), sizes)


def _choose_splits(
    reach: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each node's per-shard histograms and emit its best split and lower-weight child.

    A node is omitted if its partial histogram cannot rule out a better split on another feature.
    """
    histograms = {}
    residual_bounds = defaultdict(float)
    best_splits = []
    for batch in batches:
        for node, packed, bound in zip(
            batch["node"].to_pylist(), batch["sums"], batch["surplus"]
        ):
            histograms[node] = histograms.get(node, 0) + np.frombuffer(
                packed.as_buffer(), complex
            )
            residual_bounds[node] += bound.as_py()
    for node, hist in histograms.items():
        left = hist.reshape(len(FEATURE_COLS), -1).cumsum(axis=1)
        total = left[0, -1]
        skipped = total - left[-1, -1]
        gains = packed_split_gains(
            left[:2] if skipped else left, total.real / total.imag, total.imag
        )
        split = divmod(int(gains.argmax()), left.shape[1])
        gain_bound = (
            gain_upper_bound(
                left[2:], total, skipped, residual_bounds[node], reach[node]
            )
            if skipped
            else -1
        )
        # The margin is far larger than any rounding error.
        if gains[split] > 1.001 * gain_bound:
            best_splits.append(
                (node, *split, int(2 * left[split].imag > total.imag), gains[split])
            )
    if best_splits:
        yield pa.record_batch(
            list(map(pa.array, zip(*best_splits))),
            _parse_field_names(_BEST_SPLIT_SCHEMA),
        )


def _parse_field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


class _DistributedNodeRows:
    """A ``NodeRows`` implementation that aggregates over all partitions, for nodes of any size.

    Sums are exact, so they are only computed for the lower-weight child. Its sibling's sums are
    derived by subtracting them from the parent's.
    """

    def __init__(self, shards: Shards, rule: SplitRule):
        self.shards = shards
        self.rule = rule
        self.top = create_leaves(rule.roots["depth"])
        self.leaves = self.trees = np.arange(len(self.top))
        # Sums of the most recently aggregated nodes, and the index of each one's heavier child.
        self.sums = [_EMPTY_INDICES] * len(_SUM_FIELDS)
        self.heavier = _EMPTY_INDICES
        # Label radius around each node's mean within which rows may be partially counted.
        self.reach = np.zeros(len(self.top))

    def _measured(
        self,
        aggregate_large: Callable[[dict[int, _NodeShard]], list],
        aggregate_small: Callable[[list[int], LocalNodeRows], list],
        schema: str,
        selected: np.ndarray | slice = slice(None),
    ) -> DataFrame:
        """Return one row of aggregates per selected node and shard in which it has rows."""
        frontier = _Frontier(
            self.rule, self.top, self.leaves[selected], self.trees[selected]
        )
        names = ["node", *_parse_field_names(schema)]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (blocks := list(unpack_blocks(batches))):
                return
            for node_shards in frontier.shares(shard := _Shard(blocks)):
                small_nodes = [
                    node
                    for node, part in node_shards.items()
                    if part.extent < _BATCHED_ROWS
                ]
                for nodes, rows in _gather_node_rows(
                    shard, {node: node_shards.pop(node) for node in small_nodes}
                ):
                    yield pa.record_batch([nodes, *aggregate_small(nodes, rows)], names)
                if node_shards:
                    yield pa.record_batch(
                        [list(node_shards), *aggregate_large(node_shards)], names
                    )

        return self.shards.blocks.mapInArrow(
            aggregate_partition, f"node long, {schema}"
        )

    def summarize(self) -> NodeStats:
        needs_sums = np.bincount(self.heavier, minlength=len(self.leaves)) == 0

        def cast_stats(stats: np.ndarray) -> list[np.ndarray]:
            size, weight, total, *extrema = stats
            return [size.astype(int), weight, total, *np.array(extrema, np.float32)]

        def aggregate_large(node_shards: dict[int, _NodeShard]) -> list[np.ndarray]:
            return cast_stats(
                np.column_stack(
                    [s.summary(needs_sums[n]) for n, s in node_shards.items()]
                )
            )

        def aggregate_small(nodes: list[int], rows: LocalNodeRows) -> list[np.ndarray]:
            stats = np.vstack(rows.summarize())
            stats[: len(_SUM_FIELDS)] *= needs_sums[nodes]
            return cast_stats(stats)

        bounds_ddl = ", ".join(f"{name} float" for name in (*_LOWS, *_HIGHS))
        aggregations = (F.sum, _SUM_FIELDS), (F.min, _LOWS), (F.max, _HIGHS)
        node_stats = (
            self._measured(
                aggregate_large,
                aggregate_small,
                f"size long, weight double, total double, {bounds_ddl}",
            )
            .groupBy("node")
            .agg(
                *(
                    agg_fn(name).alias(name)
                    for agg_fn, names in aggregations
                    for name in names
                )
            )
            .toArrow()
            .sort_by("node")
        )
        sums, low, high = (
            [node_stats[name].to_numpy() for name in names] for _, names in aggregations
        )
        parent_sums, self.sums = self.sums, [values.copy() for values in sums]
        for values, parent_values in zip(self.sums, parent_sums):
            values[self.heavier] = parent_values - values[self.heavier ^ 1]
        return NodeStats(*self.sums, np.array(low), np.array(high))

    def keep(self, nodes: np.ndarray) -> None:
        self.leaves, self.trees = self.leaves[nodes], self.trees[nodes]
        self.sums, self.reach = [values[nodes] for values in self.sums], self.reach[
            nodes
        ]

    def _proven_cuts(
        self, selected: np.ndarray, splits: CandidateSplits, reach: np.ndarray
    ) -> pa.Table:
        """Return each selected node's best split, unless its partial histogram is inconclusive."""
        _, weight, total = self.sums
        splits, means, reach = (
            splits.take(selected),
            (total / weight)[selected],
            reach[selected],
        )

        def aggregate_large(node_shards: dict[int, _NodeShard]) -> list[list]:
            histograms, residual_bounds = zip(
                *(s.skim(splits, n, means[n], reach[n]) for n, s in node_shards.items())
            )
            return [[hist.tobytes() for hist in histograms], list(residual_bounds)]

        def aggregate_small(nodes: list[int], rows: LocalNodeRows) -> list[list]:
            histograms, bins = rows.histograms(splits.take(nodes))
            per_node = np.split(histograms, bins.starts[1:], axis=1)
            return [[hist.tobytes() for hist in per_node], [0.0] * len(nodes)]

        # Parallelize the histogram merge across all cores once there are enough nodes.
        cores = self.shards.blocks.sparkSession.sparkContext.defaultParallelism
        max_partitions, min_partitions = (
            math.ceil(len(selected) / nodes) for nodes in _NODES_PER_TASK
        )
        best = (
            self._measured(
                aggregate_large,
                aggregate_small,
                "sums binary, surplus double",
                selected,
            )
            .repartition(
                min(max_partitions, math.ceil(min_partitions / cores) * cores), "node"
            )
            .mapInArrow(partial(_choose_splits, reach), _BEST_SPLIT_SCHEMA)
            .toArrow()
        )
        return best.set_column(0, "node", [selected[best["node"].to_numpy()]])

    def best_cuts(self, splits: CandidateSplits) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.arange(len(self.leaves))
        sizes = self.sums[0]
        # The gain of a single random split is a poor predictor of the next split's gain.
        use_partial = sizes.sum() >= _SKIMMED_LEVEL and not self.rule.random_cuts
        best = self._proven_cuts(
            nodes, splits, self.reach * (sizes >= _SKIMMED_NODE) * use_partial
        )
        if len(unresolved := np.setdiff1d(nodes, best["node"])):
            best = pa.concat_tables(
                [best, self._proven_cuts(unresolved, splits, np.zeros(len(nodes)))]
            )
        _, feature, split_idx, lighter, gains = (
            col.to_numpy() for col in best.sort_by("node").columns
        )
        self.heavier = 2 * nodes + 1 - lighter
        self.reach = _LABEL_RADIUS_FACTOR * np.sqrt(gains.clip(0)).repeat(2)
        return feature, split_idx

    def split(self, feature: np.ndarray, threshold: np.ndarray) -> None:
        first_child, self.top = len(self.top), split_leaves(
            self.top, self.leaves, feature, threshold
        )
        if len(self.top) > MAX_TOP_NODES:
            raise ValueError("there are too many rows for so many trees of this depth")
        self.leaves, self.trees = np.arange(
            first_child, len(self.top)
        ), self.trees.repeat(2)


def _assign_subtree_groups(
    top: np.ndarray, stems: np.ndarray, n_tasks: int
) -> np.ndarray:
    """Return the subtree group ID of every node in ``top``.

    Subtree roots with similar mean labels share many rows, which are shuffled only once per group.
    """
    sorted_roots = stems[np.argsort(top["value"][stems], kind="stable")]
    sizes = top["size"][sorted_roots].astype(float)
    buckets = (np.cumsum(sizes) - sizes) // min(
        MAX_GROVE_ROWS, sizes.sum() // n_tasks + 1
    )
    group_ids = np.full(len(top), NO_SUBTREE_GROUP, np.int32)
    group_ids[sorted_roots] = np.unique(buckets, return_inverse=True)[1]
    return group_ids


def _grow_subtrees(
    shards: Shards,
    rule: SplitRule,
    top: np.ndarray,
    stems: np.ndarray,
    group_ids: np.ndarray,
) -> DataFrame:
    n_groups = int(group_ids.max(initial=0)) + 1

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frontier = _Frontier(rule, top, stems["node"], stems["tree"])
        for block in coalesce_blocks(unpack_blocks(batches), _SHUFFLE_BATCH_ROWS):
            group_masks = defaultdict(partial(np.zeros, len(block.y), bool))
            for node_shards in frontier.shares(_Shard([block])):
                for idx, node_shard in node_shards.items():
                    group_masks[int(group_ids[idx])][
                        node_shard.taken(node_shard.tiles)[0]
                    ] = True
            for group_id, mask in group_masks.items():
                packed = pack(block.take(np.flatnonzero(mask)))
                yield pa.record_batch(
                    {"grove": pa.array([group_id], pa.int32()), "packed": [packed]}
                )

    def grow_group(group_table: pa.Table) -> pa.Table:
        group_id = group_table["grove"][0].as_py()
        subtrees = []
        roots = stems[group_ids == group_id]
        frontier = _Frontier(rule, top, roots["node"], roots["tree"])
        for indices, rows in frontier.held(
            _Shard(list(unpack_blocks(group_table.to_batches())))
        ):
            nodes, _ = rule.grow(rows, roots[indices])
            metadata = {
                "grove": group_id,
                "tree": roots["tree"][indices[0]],
                "stems": roots["node"][indices],
            }
            subtrees.append({**metadata, "nodes": nodes.tobytes()})
        return pa.Table.from_pylist(subtrees)

    routed_df = shards.blocks.mapInArrow(
        route_rows, f"grove int, {PACKED_SCHEMA}"
    ).repartitionById(n_groups, "grove")
    return materialize(
        routed_df.groupBy("grove").applyInArrow(grow_group, SUBTREE_SCHEMA)
    )


def iter_subtree_group_rows(
    assignments: Iterator[tuple[np.ndarray, np.ndarray]], n_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each subtree group ID with its distinct rows, given ``(rows, group_ids)`` arrays."""
    pairs = [
        group_ids.astype(np.int64) * n_rows + rows for rows, group_ids in assignments
    ]
    if pairs:
        pairs = np.sort(np.concatenate(pairs))
        group_ids, rows = np.divmod(
            pairs[np.append(True, pairs[1:] != pairs[:-1])], n_rows
        )
        starts = np.flatnonzero(np.append(True, group_ids[1:] != group_ids[:-1]))
        yield from zip(group_ids[starts].tolist(), np.split(rows, starts[1:]))


def grow_forest(
    train_df: DataFrame, n_rows: int, rule: SplitRule
) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Train a forest and return its upper-level nodes, their group IDs, and the subtrees."""
    draws = add_sampling_hash(train_df).select("draw").take(SUFFICIENT_DRAWS)
    rule = rule.for_draws(np.array(draws, np.int64).ravel().view(np.uint64))
    spark, roots = train_df.sparkSession, rule.roots
    # Splits are unbalanced, so allow about eight upper-level nodes per full-size subtree.
    required_rows = math.ceil(8 * n_rows * len(roots) / MAX_TOP_NODES)
    max_subtree_rows = max(TREE_NODE_ROWS.of(spark), min(required_rows, MAX_GROVE_ROWS))
    is_shallow = (2.0 ** (rule.max_depth + 1)).sum() <= _SHALLOW_NODES
    if is_shallow and n_rows > _SHALLOW_STEMS * max_subtree_rows:
        max_subtree_rows = 0
    with cache_shards_by_label(train_df, n_rows) as shards:
        top, subtree_roots = rule.grow(
            _DistributedNodeRows(shards, rule), roots, max_subtree_rows
        )
        group_ids = _assign_subtree_groups(
            top, subtree_roots["node"], 3 * spark.sparkContext.defaultParallelism
        )
        return (
            top,
            group_ids,
            _grow_subtrees(
                shards, rule, top, subtree_roots, group_ids[subtree_roots["node"]]
            ),
        )
