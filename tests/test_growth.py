"""Tests for per-shard node statistics in the top levels of a tree."""

import numpy as np
import pytest

from hazeline.models import splitting
from hazeline.models.growth import _Frontier, _Shard, _NodeShard
from hazeline.models.passes import Block, quantize_for_sum
from hazeline.models.splitting import LocalNodeRows
from hazeline.models.trees import create_leaves, split_leaves
from tests.test_trees import make_split_rule


@pytest.fixture(scope="module")
def shard():
    """Return a shard with four features, the first sorted in ascending order."""
    x = np.random.default_rng(1).normal(size=(30_000, 4)).round(1)
    x[:, 0].sort()
    return _Shard(
        [Block(x, quantize_for_sum(x.sum(axis=1)), np.arange(len(x), dtype=np.uint64))]
    )


@pytest.mark.parametrize("limit", np.float32([-9, 0.3, 9]))
def test_split_on_sorted_feature_is_zero_copy(shard, limit):
    rows = np.arange(0, 30_000, 3)
    for feature in (0, 1):
        left, right = shard.sides(rows, feature, limit)
        right_mask = shard.columns[feature, rows] > limit
        assert (list(left), list(right)) == (
            list(rows[~right_mask]),
            list(rows[right_mask]),
        )
    assert all(
        child.base is rows or child is rows for child in shard.sides(rows, 0, limit)
    )


@pytest.mark.parametrize("n_rows", [2, 64, 1_000, 20_001])
def test_stats_match_for_contiguous_and_noncontiguous_rows(shard, n_rows):
    rng = np.random.default_rng(2)
    rows = np.sort(rng.permutation(30_000)[:n_rows])
    weights = rng.integers(1, 4, 30_000)
    node_shard = _NodeShard(shard, weights, rows)
    reference = LocalNodeRows(
        shard.columns.take(rows, axis=1), weights[rows], np.array([n_rows])
    )
    summary = reference.summarize()
    np.testing.assert_array_equal(
        node_shard.summary(), np.concatenate(summary, axis=None)
    )
    splits = make_split_rule(1)._cuts(make_split_rule(1).roots["seed"], summary)
    np.testing.assert_array_equal(
        node_shard.histogram(splits, 0), reference.histograms(splits)[0]
    )


def compute_leaf_stats(shard, rule, feature, threshold):
    """Return the node shards for both leaves of a tree with a single split."""
    tree = split_leaves(
        create_leaves([0]), np.array([0]), np.array([feature]), np.float32([threshold])
    )
    (node_shards,) = _Frontier(rule, tree, np.array([1, 2]), np.array([0, 0])).shares(
        shard
    )
    return list(node_shards.values())


def test_rows_far_from_threshold_are_routed_without_scanning(shard, monkeypatch):
    hashed_counts = []
    original_hash = splitting._scramble

    def hash_spy(values):
        hashed_counts.append(values.size)
        return original_hash(values)

    monkeypatch.setattr(splitting, "_scramble", hash_spy)
    node_shards = compute_leaf_stats(shard, make_split_rule(1), 0, 0.3)
    assert sum(hashed_counts) < 200
    for node_shard in node_shards:
        node_shard.summary(with_sums=False)
    assert sum(hashed_counts) < 30_000 / 4


@pytest.mark.parametrize("random_cuts", [False, True])
@pytest.mark.parametrize("feature", [0, 1])
@pytest.mark.parametrize(
    "n_values",
    [(900, 900, 900), (5, 2, 100, 100), (900, 7, 24, 129, 1, 31, *[5_000] * 6)],
)
def test_tiles_and_combined_features_match_row_level_sums(
    n_values, feature, random_cuts
):
    rng = np.random.default_rng(3)
    rule = make_split_rule(1, random_cuts=random_cuts)
    x = rng.integers(0, n_values, (40_001, len(n_values))) / 7 - 3
    x[:, 0].sort()
    shard = _Shard([Block(x, x.sum(axis=1), np.arange(len(x), dtype=np.uint64))])
    threshold, (weights,) = np.float32(x[:, feature].mean()), rule.weights(
        [0], shard.draws
    )
    right_mask = shard.columns[feature] > threshold
    for node_shard, mask in zip(
        compute_leaf_stats(shard, rule, feature, threshold), (~right_mask, right_mask)
    ):
        rows = np.flatnonzero(mask & (weights > 0))
        reference = LocalNodeRows(
            shard.columns.take(rows, axis=1), weights[rows], np.array([len(rows)])
        )
        summary = reference.summarize()
        np.testing.assert_array_equal(
            node_shard.summary(), np.concatenate(summary, axis=None)
        )
        splits = rule._cuts(rule.roots["seed"], summary)
        np.testing.assert_array_equal(
            node_shard.histogram(splits, 0), reference.histograms(splits)[0]
        )


@pytest.mark.parametrize("spread", [0.01, 1])
def test_partial_histogram_is_exact_for_two_features_and_bounds_other_gains(spread):
    rng = np.random.default_rng(5)
    rule = make_split_rule(1)
    y = np.sort(quantize_for_sum(rng.normal(size=40_001)))
    x = y[:, None] + rng.normal(size=(len(y), 4)) * [spread, spread, 9, 0]
    row_seeds = np.arange(len(y), dtype=np.uint64)
    x[np.flatnonzero(rule.sample(0)(row_seeds) == 0)[::500], :2] = 1e30, -1e30
    node_shard = _NodeShard.of_root(_Shard([Block(x, y, row_seeds)]), rule.sample(0))
    summary = LocalNodeRows(
        node_shard.shard.columns, rule.sample(0)(row_seeds), np.array([len(y)])
    ).summarize()
    low, high = np.split(np.float32(node_shard.summary()[3:, None]), 2)
    splits = rule._cuts(rule.roots["seed"], summary._replace(low=low, high=high))
    exact_cumsums = node_shard.histogram(splits, 0).cumsum(axis=1)
    total = exact_cumsums[0, -1]
    mean = total.real / total.imag

    partial_histogram, surplus = node_shard.skim(splits, 0, mean, 1.0)
    partial_cumsums = partial_histogram.cumsum(axis=1)
    np.testing.assert_array_equal(partial_cumsums[:2], exact_cumsums[:2])
    assert partial_cumsums[2, -1].imag < 0.4 * total.imag
    gain_bounds = [
        splitting.gain_upper_bound(sums, total, total - sums[-1], surplus, 1.0)
        for sums in partial_cumsums[2:]
    ]
    best_gains = splitting.packed_split_gains(exact_cumsums, mean, total.imag).max(
        axis=1
    )
    assert best_gains[2] <= gain_bounds[0] < best_gains[3] <= gain_bounds[1]
