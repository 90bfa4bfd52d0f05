"""Regression trees as a flat node array, the format used to store them and send them to tasks.

``child`` is the offset from a node to its left child. The right child, for values above the
threshold, comes next. Leaves have an infinite threshold and point to themselves. Roots have depth 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

NODE_DTYPE = np.dtype(
    [
        ("feature", "<u2"),
        ("depth", "<u2"),
        ("child", "<i4"),
        ("threshold", "<f4"),
        ("value", "<f4"),
        ("size", "<f4"),
    ]
)
# Approximate number of (tree, row) traversals per batch, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 2**15
_MAX_VALUE = 1e30


def as_single(x: np.ndarray) -> np.ndarray:
    """Clip features and cast them to float32, the precision used for split comparisons."""
    return np.ascontiguousarray(np.clip(x, -_MAX_VALUE, _MAX_VALUE), np.float32)


def compute_split_thresholds(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent values, or ``lower`` where the midpoint rounds to ``upper``."""
    midpoint = lower + (upper - lower) / 2
    return np.where(midpoint < upper, midpoint, lower)


def create_leaves(depths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Create leaf nodes at the given depths, with no prediction values assigned yet."""
    nodes = np.zeros(len(depths), NODE_DTYPE)
    nodes["depth"], nodes["threshold"] = depths, np.inf
    return nodes


def split_leaves(
    nodes: np.ndarray, leaf_idx: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Return the trees with the leaves at ``leaf_idx`` split and their children appended in order."""
    result = np.concatenate(
        [nodes, create_leaves(nodes["depth"][leaf_idx].repeat(2) + 1)]
    )
    result["child"][leaf_idx] = len(nodes) + 2 * np.arange(len(leaf_idx)) - leaf_idx
    result["feature"][leaf_idx], result["threshold"][leaf_idx] = feature, threshold
    return result


def attach_subtrees(
    base: np.ndarray, subtrees: Iterable[tuple[Sequence[int], np.ndarray]]
) -> np.ndarray:
    """Replace leaves of ``base`` with subtrees, given as (leaf indices, nodes with roots first)."""
    parts, n_nodes = [base.copy()], len(base)
    for leaf_idx, nodes in subtrees:
        roots = nodes[: len(leaf_idx)].copy()
        descendants = nodes[len(leaf_idx) :]
        offsets = np.arange(n_nodes - len(leaf_idx), n_nodes) - leaf_idx
        roots["child"] += np.where(roots["child"] > 0, offsets, 0)
        parts[0][leaf_idx] = roots
        parts.append(descendants)
        n_nodes += len(descendants)
    return np.concatenate(parts)


def _find_pruned_splits(
    nodes: np.ndarray, max_depth: int, min_split: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of split nodes that violate the given limits, and of their children."""
    should_prune = (nodes["depth"] >= max_depth) | (nodes["size"] < min_split)
    parents = np.flatnonzero(should_prune & (nodes["child"] > 0))
    return parents, parents + nodes["child"][parents] + np.array([[0], [1]])


def prune(nodes: np.ndarray, max_depth: int, min_split: int) -> np.ndarray:
    """Return the trees pruned as if they had been trained with stricter stopping criteria."""
    parents, children = _find_pruned_splits(nodes, max_depth, min_split)
    pruned = nodes.copy()
    keep_mask = np.ones(len(nodes), bool)
    pruned["child"][parents], pruned["threshold"][parents], keep_mask[children] = (
        0,
        np.inf,
        False,
    )
    positions = np.cumsum(keep_mask)
    pruned["child"] = positions[np.arange(len(nodes)) + pruned["child"]] - positions
    return pruned[keep_mask]


def get_pruned_values(nodes: np.ndarray, max_depth: int, min_split: int) -> np.ndarray:
    """Return, for each node, the prediction its rows would receive after :func:`prune`."""
    parents, children = _find_pruned_splits(nodes, max_depth, min_split)
    source_idx = np.arange(len(nodes))
    source_idx[children] = parents
    for _ in range(int(nodes["depth"].max()).bit_length()):
        source_idx = source_idx[source_idx]
    return nodes["value"][source_idx].astype(float)


def _shuffle_bytes(numbers: np.ndarray) -> bytes:
    """Group bytes by their position within each number to improve compression."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unshuffle_bytes(shuffled: np.ndarray, dtype: str) -> np.ndarray:
    return shuffled.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def compress(nodes: np.ndarray, n_trees: int) -> bytes:
    """Losslessly compress the splits and leaf values of the first ``n_trees`` trees.

    Nodes are stored in breadth-first order, so child pointers are not needed. Trees trained on the
    same rows share most splits and leaf values, so dictionary encoding takes a few bytes per node.
    """
    child = nodes["child"]
    levels = [np.flatnonzero(nodes["depth"] == 0)[:n_trees]]
    while len(parents := levels[-1][child[levels[-1]] > 0]):
        levels.append(np.add.outer(parents + child[parents], [0, 1]).ravel())
    tags = np.where(child > 0, nodes["feature"].astype(np.int64) + 1, 0)
    payloads = np.where(child > 0, nodes["threshold"], nodes["value"]).view(np.uint32)
    encoded = (tags << 32 | payloads)[np.concatenate(levels)]
    distinct, indices = np.unique(encoded, return_inverse=True)
    header = np.array([len(levels[0]), len(distinct)], "<u4").tobytes()
    parts = np.diff(distinct, prepend=0).astype("<i8"), indices.astype("<u4")
    return header + zlib.compress(b"".join(map(_shuffle_bytes, parts)), 1)


def decompress(packed: bytes) -> np.ndarray:
    """Restore trees from :func:`compress`. They predict as before but can no longer be pruned."""
    n_trees, n_distinct = np.frombuffer(packed[:8], "<u4").tolist()
    deltas, indices = np.split(
        np.frombuffer(zlib.decompress(packed[8:]), np.uint8), [8 * n_distinct]
    )
    encoded = _unshuffle_bytes(deltas, "<i8").cumsum()[_unshuffle_bytes(indices, "<u4")]
    tags = encoded >> 32
    payloads = encoded.astype(np.uint32).view(np.float32)
    parents = np.flatnonzero(tags)
    level_ends = [0, n_trees]
    while level_ends[-1] < len(encoded):
        level_ends.append(n_trees + 2 * parents.searchsorted(level_ends[-1]))
    nodes = create_leaves(np.arange(len(level_ends) - 1).repeat(np.diff(level_ends)))
    nodes["value"], nodes["size"] = np.where(tags > 0, 0, payloads), np.inf
    nodes["child"][parents] = n_trees + 2 * np.arange(len(parents)) - parents
    nodes["feature"][parents], nodes["threshold"][parents] = (
        tags[parents] - 1,
        payloads[parents],
    )
    return nodes


class TreeTraverser:
    """Vectorised tree traversal for batches of rows."""

    def __init__(self, nodes: np.ndarray, stride: int = 5):
        self.roots = np.flatnonzero(nodes["depth"] == 0)
        # Rows that have reached a leaf are filtered out only every ``stride`` steps.
        self.is_split = nodes["child"] > 0
        self.stride = min(nodes["depth"].max(initial=0), stride)
        self.left = np.arange(len(nodes)) + nodes["child"]
        self.feature = nodes["feature"].astype(int)
        self.threshold = nodes["threshold"].copy()

    def leaves(
        self, trees: Sequence[int], x: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each of ``trees`` with the leaf index for every row of the float32 matrix ``x``."""
        trees_per_batch = max(1, _TRAVERSAL_BATCH_SIZE // max(len(x), 1))
        for start in range(0, len(trees), trees_per_batch):
            batch = trees[start : start + trees_per_batch]
            yield from zip(batch, self._descend(self.roots[batch], x))

    def _descend(self, roots: np.ndarray, x: np.ndarray) -> np.ndarray:
        leaf_idx = np.repeat(roots, len(x))
        flat_x = x.ravel()
        active = np.arange(len(leaf_idx))
        node_idx = leaf_idx
        row_offsets = np.tile(np.arange(len(x)) * x.shape[1], len(roots))
        while len(active):
            for _ in range(self.stride):
                values = flat_x.take(
                    row_offsets + self.feature.take(node_idx, mode="wrap"), mode="wrap"
                )
                node_idx = self.left.take(node_idx, mode="wrap") + (
                    values > self.threshold.take(node_idx, mode="wrap")
                )
            leaf_idx[active] = node_idx
            remaining = np.flatnonzero(self.is_split[node_idx])
            active = active[remaining]
            node_idx = node_idx[remaining]
            row_offsets = row_offsets[remaining]
        return leaf_idx.reshape(len(roots), len(x))
