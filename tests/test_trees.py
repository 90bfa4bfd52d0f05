"""Test tree growth, pruning, merging and traversal on in-memory rows within a single task."""

import numpy as np
import pytest

from hazeline.models.boosting import _build_histograms
from hazeline.models.forests import ForestSettings, _LeafAccumulator
from hazeline.models.passes import Block, quantize_for_sum
from hazeline.models.splitting import LocalNodeRows, SplitRule, as_columns
from hazeline.models.trees import (
    TreeTraverser,
    as_single,
    compress,
    decompress,
    create_leaves,
    prune,
    get_pruned_values,
    split_leaves,
)

parametrize_random_cuts = pytest.mark.parametrize("random_cuts", [False, True])


def leaves(nodes, n_trees, x):
    return np.array(
        [
            leaf_ids
            for _, leaf_ids in TreeTraverser(nodes).leaves(range(n_trees), as_single(x))
        ]
    )


def predict_per_tree(nodes, n_trees, x):
    return nodes["value"][leaves(nodes, n_trees, x)]


def make_split_rule(n_trees, max_depth=99, min_split=2, random_cuts=False):
    limits = np.full(n_trees, max_depth), np.full(n_trees, min_split)
    return SplitRule(*limits, np.arange(n_trees), random_cuts)


def grow(x, y, weights, *rule_args):
    """Grow one tree per row of ``weights``, which holds that tree's count for each sample."""
    rule, (tree, row) = make_split_rule(len(weights), *rule_args), np.nonzero(weights)
    rows = LocalNodeRows(
        as_columns(Block(x[row], y[row], row)), weights[tree, row], np.bincount(tree)
    )
    return rule.grow(rows, rule.roots)[0]


@pytest.fixture
def sample():
    """Return features (two informative, one low-cardinality, one constant) and a stepped label."""
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [rng.normal(size=(600, 2)), rng.integers(0, 3, 600), np.ones(600)]
    )
    return x, quantize_for_sum(10 * x[:, 0] + 50 * (x[:, 1] > 0.5))


@parametrize_random_cuts
def test_fully_grown_tree_reproduces_training_labels(sample, random_cuts):
    x, y = sample
    nodes = grow(x, y, np.ones((3, len(y))), 99, 2, random_cuts)
    np.testing.assert_allclose(
        predict_per_tree(nodes, 3, x), np.tile(y, (3, 1)), rtol=1e-6
    )


@parametrize_random_cuts
def test_leaf_value_is_weighted_mean_of_labels(sample, random_cuts):
    x, y = sample
    weights = np.random.default_rng(3).poisson(1, (4, len(y)))
    nodes = grow(x, y, weights, 4, 30, random_cuts)
    for leaf_ids, sample_weights in zip(leaves(nodes, 4, x), weights):
        assert 1 < len(set(leaf_ids)) <= 2**4
        for leaf in set(leaf_ids):
            in_leaf = leaf_ids == leaf
            assert nodes["size"][leaf] == np.count_nonzero(sample_weights[in_leaf])
            mean = np.average(y[in_leaf], weights=sample_weights[in_leaf])
            assert nodes["value"][leaf] == pytest.approx(mean, abs=1e-4)
    assert nodes["size"][nodes["child"] > 0].min() >= 30


def predict_with_reference_tree(x, y, depth):
    """Return in-sample predictions of a tree that searches all splits at every node."""
    cuts = [column > value for column in x.T for value in np.unique(column)[:-1]]
    fitted = np.full(len(y), y.mean())
    if depth and cuts:
        best = min(
            cuts,
            key=lambda cut: sum(mask.sum() * y[mask].var() for mask in (cut, ~cut)),
        )
        for mask in (best, ~best):
            fitted[mask] = predict_with_reference_tree(x[mask], y[mask], depth - 1)
    return fitted


def test_binned_splits_explain_nearly_as_much_variance_as_exact_splits(sample):
    x, y = sample
    (fitted,) = predict_per_tree(grow(x, y, np.ones((1, len(y))), 3), 1, x)
    assert fitted.var() >= 0.98 * predict_with_reference_tree(x, y, 3).var()


@parametrize_random_cuts
def test_samples_equal_in_float32_are_not_split(random_cuts):
    x = np.array([[1.0, 5.0], [1.0 + 1e-12, 5.0]])
    (root,) = grow(x, np.array([0.0, 9.0]), np.array([[1, 2]]), 5, 2, random_cuts)
    assert (root["child"], root["value"]) == (0, 6)


@parametrize_random_cuts
def test_splits_separate_adjacent_floats_and_extreme_values(random_cuts):
    x = np.array([[1.0], [1 + 2**-23], [1e300], [-1e300]])
    y = np.arange(4.0)
    nodes = grow(x, y, np.ones((20, 4)), 9, 2, random_cuts)
    np.testing.assert_array_equal(predict_per_tree(nodes, 20, x), np.tile(y, (20, 1)))


@pytest.mark.parametrize(("max_depth", "min_split"), [(0, 2), (3, 2), (6, 25), (99, 4)])
def test_pruned_tree_matches_tree_grown_with_stricter_limits(
    sample, max_depth, min_split
):
    x, y = sample
    weights = np.random.default_rng(3).poisson(1, (3, len(y)))
    unpruned = grow(x, y, weights)
    expected = predict_per_tree(grow(x, y, weights[:2], max_depth, min_split), 2, x)

    np.testing.assert_array_equal(
        predict_per_tree(prune(unpruned, max_depth, min_split), 2, x), expected
    )
    values = get_pruned_values(unpruned, max_depth, min_split)
    np.testing.assert_array_equal(values[leaves(unpruned, 2, x)], expected)


@pytest.mark.parametrize("n_rows", [1, 60])
def test_compression_reduces_size_and_preserves_predictions(sample, n_rows):
    x, y = sample
    weights = 1 + np.random.default_rng(3).poisson(1, (100, n_rows))
    nodes = np.concatenate([grow(x, y, batch, 10) for batch in np.split(weights, 2)])
    compressed = compress(nodes, 100)
    assert len(compressed) < nodes.nbytes / 8
    np.testing.assert_array_equal(
        predict_per_tree(decompress(compressed), 100, x),
        predict_per_tree(nodes, 100, x),
    )


def test_bootstrap_samples_are_independent_poisson_counts_and_never_empty():
    rule = make_split_rule(50)
    draws = np.arange(20_000, dtype=np.uint64)
    weights = rule.weights(range(50), draws)
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.01)
    assert np.abs(np.corrcoef(weights) - np.eye(50)).max() < 0.04
    assert rule.for_draws(draws[:1]).weights(range(50), draws[:1]).all()


def test_boosting_aggregates_shard_blocks_into_one_histogram():
    root = create_leaves([0])
    stump = split_leaves(root, np.array([0]), np.array([0]), np.array([0]))
    block = Block(
        np.array([[0], [1], [1]], np.uint16), np.array([[1.0], [2.0], [4.0]]), None
    )
    (sums,) = _build_histograms(
        2, [create_leaves([])], [[stump, root]], iter([block, block])
    )
    assert list(sums.view(complex)) == [2 + 2j, 0, 0, 12 + 4j, 2 + 2j, 12 + 4j]


def test_dropping_node_is_zero_copy_and_next_split_excludes_its_rows():
    columns = np.float32([[1, 2, 3, 4, 5, 6], [10, 10, 30, 40, 50, 60]])
    rows = LocalNodeRows(columns, np.ones(6), np.array([2, 4]))
    rows.keep(np.array([1]))
    assert rows.columns is columns
    rows.split(np.array([0]), np.float32([3.5]))
    assert list(rows.summarize().total) == [30, 150]


@parametrize_random_cuts
def test_aggregating_large_nodes_separately_does_not_change_trees(
    monkeypatch, random_cuts
):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(40_000, 4))
    weights = rng.poisson(1, (2, 40_000))
    y = quantize_for_sum(np.where(x[:, 0] > 1, 9, x[:, 1] * x[:, 2] + x[:, 0]))
    baseline_nodes = grow(x, y, weights, 8, 2, random_cuts)
    monkeypatch.setattr("hazeline.models.splitting._ALONE_ROWS", (np.inf, np.inf))
    np.testing.assert_array_equal(
        baseline_nodes, grow(x, y, weights, 8, 2, random_cuts)
    )


def test_large_node_with_one_cut_per_feature_avoids_scatter_add(monkeypatch):
    x = np.random.default_rng(4).normal(size=(9_000, 4))
    rule = make_split_rule(1, random_cuts=True)
    rows = LocalNodeRows(
        as_columns(Block(x, x[:, 0], None)), np.ones(9_000), np.array([9_000])
    )
    cuts = rule._cuts(rule.roots["seed"], rows.summarize())
    with monkeypatch.context() as patched:
        patched.delattr(np, "add")
        sums, _ = rows.histograms(cuts)
    for feature, histogram in enumerate(sums):
        bin_ids = cuts.cells(feature, rows.runs.sizes, rows.columns[feature])
        assert list(histogram) == [
            rows.terms[bin_ids == bin_id].sum() for bin_id in (0, 1)
        ]


def test_leaf_accumulator_processes_large_input_in_batches(sample, monkeypatch):
    def spy_leaves(traverser, trees, rows):
        batch_sizes.append(len(rows))
        return original_leaves(traverser, trees, rows)

    x, y = sample
    nodes = grow(x, y, np.ones((2, len(y))), 5)
    x_large = np.tile(x, (30, 1))
    expected = predict_per_tree(nodes, 2, x_large).sum(axis=0, dtype=float)
    original_leaves = TreeTraverser.leaves
    batch_sizes = []
    monkeypatch.setattr(TreeTraverser, "leaves", spy_leaves)
    np.testing.assert_array_equal(
        _LeafAccumulator([ForestSettings(2, 5)], nodes)(x_large)[:, 0], expected
    )
    assert max(batch_sizes) <= 2**13
