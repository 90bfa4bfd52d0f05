"""Node splitting for tree ensembles, shared by distributed and local training.

Each node generates evenly spaced, randomly offset candidate splits over its range of every feature
and selects the one that most reduces squared error. With one candidate per feature, this is the
extremely randomised trees algorithm. It needs only minima, maxima and exact sums, and all random
values are derived from a hash of the node's path. The resulting tree is therefore identical whether
a node's rows are aggregated across the cluster or processed in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np

from hazeline.models.passes import Block, quantize_for_sum
from hazeline.models.trees import (
    as_single,
    compute_split_thresholds,
    create_leaves,
    split_leaves,
)
from hazeline.operators.scoring import SEED

# Random forest nodes try one split per feature for every ROWS_PER_CUT rows, within these bounds.
ROWS_PER_CUT, MIN_CUTS, MAX_CUTS = 4, 3, 64
# A node awaiting processing: its tree, depth, node index and path hash.
PENDING_NODE_DTYPE = np.dtype(
    [("tree", "i8"), ("depth", "i8"), ("node", "i8"), ("seed", "u8")]
)
# The probability that a bootstrap sample excludes all of this many rows is below 1e-27.
SUFFICIENT_DRAWS = 64
# Rows per chunk, sized to fit in the CPU cache.
CACHED_ROWS = 2**13
# Columns with a narrower range are treated as constant.
_MIN_RANGE = np.float32(1e-30)
# Row counts at which a per-node histogram beats batching, for one and for multiple candidate splits.
_ALONE_ROWS = 2**10, 2**13
_POISSON_STEPS = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(8)])
# Lookup table from the upper 16 bits of a hash to a Poisson count.
_POISSON_COUNTS = (
    _POISSON_STEPS.astype(int).searchsorted(np.arange(2**16), "right").astype("u1")
)

# Chunks of a node's rows: columnar features, and weighted labels packed with their weights.
RowChunks = Iterator[tuple[np.ndarray, np.ndarray]]
# Maps per-row random draws to one tree's sample counts.
Sampler = Callable[[np.ndarray], np.ndarray]


def _scramble(values: np.ndarray) -> np.ndarray:
    """Apply, in place, the steps of :func:`_splitmix64` that affect the upper 31 bits."""
    values += np.uint64(0x9E3779B97F4A7C15)
    shifted = np.empty_like(values)
    for bits, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= np.right_shift(values, np.uint64(bits), out=shifted)
        values *= np.uint64(factor)
    return values


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    values = _scramble(values.astype(np.uint64))
    return values ^ values >> np.uint64(31)


def split_gain(
    left_total: np.ndarray,
    left_weight: np.ndarray,
    mean: np.ndarray,
    weight: np.ndarray,
) -> np.ndarray:
    """Compute a split's reduction in mean squared error from the left child's sums."""
    residual_sum = left_total - left_weight * mean
    return residual_sum * residual_sum / (left_weight * (weight - left_weight))


def packed_split_gains(
    left_sums: np.ndarray, mean: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Compute :func:`split_gain` from sums with weight as imaginary part; -1 if a side is empty."""
    with np.errstate(all="ignore"):
        gains = split_gain(left_sums.real, left_sums.imag, mean, weight)
    gains[~np.isfinite(gains)] = -1
    return gains


def gain_upper_bound(
    left_sums: np.ndarray,
    total: complex,
    unassigned: complex,
    positive_sum: float,
    max_residual: float,
) -> float:
    """Return an upper bound on any split's gain, whichever side each unassigned row falls on.

    ``unassigned`` holds the packed sums of those rows. Their labels are within ``max_residual`` of
    the node mean, and their positive residuals total at most ``positive_sum``. The sums of any
    subset therefore lie in a hexagon, and the gain, being convex, is maximal at one of its vertices.
    """
    mean = total.real / total.imag
    residual_sum = unassigned.real - mean * unassigned.imag
    positive_sum = min(
        positive_sum, (max_residual * unassigned.imag + residual_sum) / 2
    )
    above = positive_sum / max_residual * (mean + max_residual + 1j)
    below = (positive_sum - residual_sum) / max_residual * (mean - max_residual + 1j)
    vertices = np.array(
        [0, above, below, unassigned - above, unassigned - below, unassigned]
    )
    return packed_split_gains(left_sums[..., None] + vertices, mean, total.imag).max()


class NodeStats(NamedTuple):
    """Per-node row count, total weight, weighted label sum, and min/max of features and label."""

    size: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, nodes: np.ndarray) -> NodeStats:
        return NodeStats(*(values.take(nodes, axis=-1) for values in self))


class CandidateSplits(NamedTuple):
    """Each node's ``count`` candidate splits per feature. Split ``c`` is bin ``c``'s upper edge."""

    count: np.ndarray
    low: np.ndarray
    scale: np.ndarray
    shift: np.ndarray

    def take(self, nodes: np.ndarray) -> CandidateSplits:
        return CandidateSplits(*(values.take(nodes, axis=-1) for values in self))

    def cells(
        self, feature: int, sizes: np.ndarray | int, values: np.ndarray
    ) -> np.ndarray:
        low, scale, shift = (param[feature].repeat(sizes) for param in self[1:])
        return ((values - low) * scale + shift).astype(np.int32)

    def square_cells(
        self, node: int, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Return a node's flattened 2D bin indices for the first two features, clipped to range."""
        count, flat_bins = int(self.count[node]), 0
        for feature, values in enumerate((first, second)):
            low, scale, shift = (param[feature, node] for param in self[1:])
            with np.errstate(over="ignore"):
                scaled = (values - low) * scale + shift
            flat_bins = flat_bins * (count + 1) + scaled.clip(
                0, count, out=scaled
            ).astype(np.int32)
        return flat_bins.astype(int)

    def histogram(self, node: int, n_rows: int, chunks: RowChunks) -> np.ndarray:
        """Sum the weighted labels and weights of a node's ``n_rows`` rows by feature and bin.

        Large nodes process features in pairs using 2D histograms, which halves the cost. With a
        single candidate split, the sums on both sides come from a matrix product.
        """
        n_bins = int(self.count[node]) + 1
        n_features = len(self.low)
        low, scale, shift = (param[:, node, None] for param in self[1:])
        n_pairs = n_features // 2
        use_pairs = 4 < n_bins**2 < n_rows and n_features % 2 == 0
        sums = np.zeros(
            (n_pairs, n_bins**2) if use_pairs else (n_features, n_bins), complex
        )
        for values, terms in chunks:
            scaled = values - low
            scaled *= scale
            scaled += shift
            if n_bins == 2:
                is_right = (scaled >= 1).astype(float)
                right_sums = is_right @ terms.real.copy() + 1j * (
                    is_right @ terms.imag.copy()
                )
                sums[:, 0] += terms.sum() - right_sums
                sums[:, 1] += right_sums
                continue
            bins = scaled.astype(np.int32)
            if use_pairs:
                bins = bins[:n_pairs] * n_bins + bins[n_pairs:]
            for feature_sums, feature_bins in zip(sums, bins):
                np.add.at(feature_sums, feature_bins.astype(int), terms)
        if use_pairs:
            joint_sums = sums.reshape(-1, n_bins, n_bins)
            sums = np.vstack([joint_sums.sum(axis=2), joint_sums.sum(axis=1)])
        return sums

    def thresholds(
        self, feature: np.ndarray, split_idx: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        idx = feature, np.arange(len(feature))
        edges = self.low[idx] + (
            (split_idx + 1 - self.shift[idx]) / self.scale[idx]
        ).astype(np.float32)
        return np.minimum(edges, np.nextafter(high[idx], self.low[idx]))


class NodeRows(Protocol):
    """Training rows grouped by node. Every node has at least one row."""

    def summarize(self) -> NodeStats:
        """Return summary statistics for each node."""

    def keep(self, nodes: np.ndarray) -> None:
        """Retain only the nodes at the given indices."""

    def best_cuts(self, candidates: CandidateSplits) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's feature and split index maximising :func:`split_gain` (first on ties)."""

    def split(self, feature: np.ndarray, threshold: np.ndarray) -> None:
        """Replace each node with its left and right children."""


class _Segments:
    """Contiguous segments along an array's last axis, one per node."""

    def __init__(self, sizes: np.ndarray):
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes

    def each(self, node_values: np.ndarray) -> np.ndarray:
        return node_values.repeat(self.sizes)

    def nodes(self) -> np.ndarray:
        return self.each(np.arange(len(self.sizes)))

    def fold(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values, self.starts, axis=-1)


def as_columns(block: Block) -> np.ndarray:
    """Convert a block to columnar layout, with the features followed by the label."""
    return np.vstack([as_single(block.x.T), as_single(quantize_for_sum(block.y))])


class LocalNodeRows:
    """In-memory :class:`NodeRows` for a single task, stored by column and ordered by node."""

    def __init__(self, columns: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
        self.columns = columns
        self.runs = _Segments(sizes)
        # Pack each row's weighted label and weight into a complex number to sum both at once.
        self.terms = (columns[-1].astype(float) + 1j) * weights
        # Row indices of the active nodes. Rows of dropped nodes remain stored until the next split.
        self.places = np.arange(len(self.terms))

    def summarize(self) -> NodeStats:
        sums = self.runs.fold(np.add, self.terms)
        bounds = (
            self.runs.fold(ufunc, self.columns) for ufunc in (np.minimum, np.maximum)
        )
        return NodeStats(self.runs.sizes, sums.imag, sums.real, *bounds)

    def keep(self, nodes: np.ndarray) -> None:
        if len(nodes) < len(self.runs.sizes):
            keep_mask = self.runs.each(
                np.bincount(nodes, minlength=len(self.runs.sizes)) > 0
            )
            self.places, self.runs = self.places[keep_mask], _Segments(
                self.runs.sizes[nodes]
            )

    def _pieces(self, node: int) -> RowChunks:
        first_row = self.places[self.runs.starts[node]]
        end = first_row + self.runs.sizes[node]
        for start in range(first_row, end, CACHED_ROWS):
            chunk = slice(start, min(start + CACHED_ROWS, end))
            yield self.columns[:-1, chunk], self.terms[chunk]

    def histograms(self, candidates: CandidateSplits) -> tuple[np.ndarray, _Segments]:
        """Return per-feature bin sums for all nodes, and the segments that map bins to nodes."""
        bins = _Segments(candidates.count + 1)
        sums = np.zeros((len(candidates.low), bins.sizes.sum()), complex)
        is_large = self.runs.sizes >= np.where(candidates.count == 1, *_ALONE_ROWS)
        for node in np.flatnonzero(is_large):
            bin_idx = slice(bins.starts[node], bins.starts[node] + bins.sizes[node])
            sums[:, bin_idx] = candidates.histogram(
                node, self.runs.sizes[node], self._pieces(node)
            )
        if is_large.all():
            return sums, bins
        batch_rows = self.places[self.runs.each(~is_large)]
        sizes = self.runs.sizes * ~is_large
        terms = self.terms.take(batch_rows, mode="wrap")
        offsets = bins.starts.astype(np.int32).repeat(sizes)
        for feature, values in enumerate(self.columns[:-1]):
            bin_idx = offsets + candidates.cells(
                feature, sizes, values.take(batch_rows, mode="wrap")
            )
            np.add.at(sums[feature], bin_idx.astype(int), terms)
        return sums, bins

    def best_cuts(self, candidates: CandidateSplits) -> tuple[np.ndarray, np.ndarray]:
        sums, bins = self.histograms(candidates)
        totals = bins.fold(np.add, sums[0])
        n_bins = sums.shape[1]
        # Subtract each node's total from the next node's first bin to reset the cumulative sum.
        sums[:, bins.starts[1:]] -= totals[:-1]
        mean = bins.each(totals.real / totals.imag)
        weight = bins.each(totals.imag)
        gains = packed_split_gains(sums.cumsum(axis=1, out=sums), mean, weight)
        max_indices = np.flatnonzero(
            gains == bins.each(bins.fold(np.maximum, gains.max(axis=0)))
        )
        best_idx = np.full(len(totals), gains.size)
        np.minimum.at(best_idx, bins.nodes()[max_indices % n_bins], max_indices)
        return best_idx // n_bins, best_idx % n_bins - bins.starts

    def split(self, feature: np.ndarray, threshold: np.ndarray) -> None:
        order = np.empty_like(self.places)
        values = self.columns.ravel()[
            self.runs.each(feature * len(self.terms)) + self.places
        ]
        goes_right = values > self.runs.each(threshold)
        n_right = self.runs.fold(np.add, goes_right)
        sizes = np.column_stack([self.runs.sizes - n_right, n_right]).ravel()
        is_right = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        order[~is_right], order[is_right] = map(
            self.places.compress, (~goes_right, goes_right)
        )
        # Indices are always in range; mode="wrap" only skips the slow bounds check.
        self.columns = self.columns.take(order, axis=1, mode="wrap")
        self.terms, self.runs = self.terms.take(order, mode="wrap"), _Segments(sizes)
        self.places = np.arange(len(order))


@dataclass(frozen=True)
class SplitRule:
    """Per-tree stopping criteria and bootstrap seeds. ``random_cuts`` disables bootstrapping."""

    max_depth: np.ndarray
    min_split: np.ndarray
    samples: np.ndarray
    random_cuts: bool

    def for_draws(self, draws: np.ndarray) -> SplitRule:
        """Return the rule, reseeded until every sample includes one of the first ``draws``."""
        rule, trees = self, range(len(self.samples))
        while not (
            has_rows := rule.weights(trees, draws[:SUFFICIENT_DRAWS]).any(axis=1)
        ).all():
            rule = replace(rule, samples=rule.samples + len(trees) * ~has_rows)
        return rule

    @property
    def roots(self) -> np.ndarray:
        """The pending root node of each tree."""
        pending = np.zeros(len(self.max_depth), PENDING_NODE_DTYPE)
        pending["tree"] = pending["node"] = np.arange(len(pending))
        pending["seed"] = _splitmix64(pending["tree"] + (SEED << 32))
        return pending

    def weights(self, trees: Sequence[int], draws: np.ndarray) -> np.ndarray:
        """Return sample counts per tree and row: 1, or a Poisson count from a hash of both."""
        return self._counts(_splitmix64(self.samples[trees])[:, None], draws)

    def sample(self, tree: int) -> Sampler:
        """Return a sampler that computes one tree's :meth:`weights` for a chunk of rows."""
        return partial(self._counts, _splitmix64(self.samples[[tree]])[0])

    def _counts(self, seeds: np.ndarray, draws: np.ndarray) -> np.ndarray:
        if self.random_cuts:
            return np.ones(np.broadcast(seeds, draws).shape, np.uint8)
        hashes = _scramble(draws ^ seeds)
        hashes >>= np.uint64(48)
        return _POISSON_COUNTS.take(hashes.view(np.int64), mode="wrap")

    def _cuts(self, seeds: np.ndarray, stats: NodeStats) -> CandidateSplits:
        limits = (1, 1) if self.random_cuts else (MIN_CUTS, MAX_CUTS)
        count = np.clip(stats.size // ROWS_PER_CUT, *limits)
        low = stats.low[:-1]
        scale = count.astype(np.float32) / np.maximum(stats.high[:-1] - low, _MIN_RANGE)
        jitter = (
            seeds * (_splitmix64(np.arange(len(low))) | np.uint64(1))[:, None]
        ) >> np.uint64(52)
        return CandidateSplits(
            count, low, scale, (jitter.astype(np.float32) + 0.5) / 2**12
        )

    def grow(
        self, rows: NodeRows, pending: np.ndarray, max_deferred_rows: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow trees level by level from the ``pending`` nodes and their ``rows``.

        Returns the node array, starting with the nodes in ``pending``, and the nodes deferred for
        growing elsewhere: splittable non-root nodes with at most ``max_deferred_rows`` rows.
        """
        nodes = create_leaves(pending["depth"])
        pending = pending.copy()
        parents = []
        deferred = []
        while True:
            level = nodes[-len(pending) :]
            stats = rows.summarize()
            pending["node"] = np.arange(len(nodes) - len(pending), len(nodes))
            level["size"], level["value"] = stats.size, stats.total / stats.weight
            if len(parents) and not self.random_cuts:
                feature = nodes["feature"][parents]
                left = np.arange(0, len(pending), 2)
                bounds = stats.high[feature, left], stats.low[feature, left + 1]
                nodes["threshold"][parents] = compute_split_thresholds(*bounds)

            is_varying = stats.high - stats.low > _MIN_RANGE
            can_split = is_varying[-1] & is_varying[:-1].any(axis=0)
            can_split &= pending["depth"] < self.max_depth[pending["tree"]]
            can_split &= stats.size >= self.min_split[pending["tree"]]
            is_small = (stats.size <= max_deferred_rows) & (pending["depth"] > 0)
            deferred.append(pending[can_split & is_small])
            to_split = np.flatnonzero(can_split & ~is_small)
            if not len(to_split):
                return nodes, np.concatenate(deferred)

            rows.keep(to_split)
            stats = stats.take(to_split)
            parents = pending["node"][to_split]
            candidates = self._cuts(pending["seed"][to_split], stats)
            feature, split_idx = rows.best_cuts(candidates)
            threshold = candidates.thresholds(feature, split_idx, stats.high)
            rows.split(feature, threshold)
            nodes = split_leaves(nodes, parents, feature, threshold)
            pending = pending[to_split.repeat(2)]
            pending["depth"] += 1
            pending["seed"] = _splitmix64(
                pending["seed"] + np.arange(len(pending), dtype=np.uint64) % 2
            )
