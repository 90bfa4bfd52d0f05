"""Test exact models against brute force on edge-case data, and the rest by held-out accuracy."""

import math
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest

from hazeline.columns import FEATURE_COLS, KEY_COLS
from hazeline.models import boosting, families, growth, passes, regions, svr
from hazeline.models.boosting import BoostedTrees, BoostingSettings
from hazeline.models.data import TrainingData
from hazeline.models.forests import Forests, ForestSettings
from hazeline.models.neural import NetworkSettings, NeuralNetworks
from hazeline.models.saved import SavedModel
from hazeline.models.svr import KernelSvr, kernel_matrix
from hazeline.models.trees import TreeTraverser, as_single
from hazeline.plans import features, features_sql, training
from hazeline.session import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    NEIGHBOR_REGION_ROWS,
    TREE_NODE_ROWS,
)
from hazeline.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    assert_scores_match,
    run_sql,
    compute_expected_scores,
    to_pandas,
)
from tests.test_trees import predict_with_reference_tree

SCALED_COLUMNS = [f"z_{name}" for name in FEATURE_COLS]
WEIGHT_COLUMNS = [f"w_{name}" for name in FEATURE_COLS]


class TrainingDataset:
    """Input tables, their materialized feature table, and scaled rows from the reference SQL."""

    def __init__(self, spark, data_dir, work_dir):
        self.data_dir = data_dir
        self.workspace = Workspace(spark, str(work_dir))
        self.features = features.build_feature_table(
            spark, data_dir, work_dir=str(work_dir)
        )
        self.rows = to_pandas(run_sql(data_dir, features_sql.SCALED_ROWS), *KEY_COLS)
        self.train = self.rows[self.rows.data_split == "train"]
        self.x, self.y = (
            self.train[SCALED_COLUMNS].to_numpy(),
            self.train.aqi.to_numpy(),
        )

    def run(self, job, *sort_cols):
        result = job(self.workspace.spark, self.data_dir, work_dir=self.workspace.root)
        return to_pandas(result, *(sort_cols or ["config"]))

    def saved(self, name):
        return SavedModel.load(self.workspace.model_folder(name))

    def saved_predictions(self, name):
        return to_pandas(self.saved(name).predict(self.features), *KEY_COLS).prediction


@pytest.fixture(scope="module")
def odd(spark, odd_dir, tmp_path_factory):
    return TrainingDataset(spark, odd_dir, tmp_path_factory.mktemp("work"))


@pytest.fixture(scope="module")
def usual(spark, small_dir, tmp_path_factory):
    return TrainingDataset(spark, small_dir, tmp_path_factory.mktemp("work"))


def assert_best_is_marked(comparison):
    assert list(comparison.index[comparison.is_best]) == [
        comparison.combined_score.idxmin()
    ]


def get_verified_linear_fits(dataset, job):
    """Yield each configuration's row and weights after checking its scores against the weights."""
    result = dataset.run(job)
    if "is_best" in result:
        assert_best_is_marked(result)
    for _, row in result.iterrows():
        weights = row[WEIGHT_COLUMNS].to_numpy(float)
        assert_scores_match(
            row, dataset.rows, row.intercept + dataset.rows[SCALED_COLUMNS] @ weights
        )
        yield row, weights


def test_least_squares(odd):
    ((row, weights),) = get_verified_linear_fits(odd, training.train_linear_regression)
    assert row.intercept == pytest.approx(odd.y.mean())
    assert weights == pytest.approx(
        np.linalg.lstsq(odd.x, odd.y - odd.y.mean())[0], abs=1e-5
    )
    assert_scores_match(row, odd.rows, odd.saved_predictions("linear"))


def test_least_squares_shares_weight_between_equal_features_and_ignores_constants(
    spark, tables
):
    start = datetime(2024, 1, 1)
    rows = [
        (n, 1, start + timedelta(hours=n), 1, n % 11, n % 11, 9, 50, 2)
        for n in range(99)
    ]
    row = training.train_linear_regression(spark, tables(observations=rows)).first()
    assert row.w_pm2_5 == pytest.approx(row.w_pm10)
    assert (row.w_humidity, row.w_month, row.test_rmse) == pytest.approx(
        (0, 0, 0), abs=0.05
    )


def test_ridge(odd):
    fits = get_verified_linear_fits(odd, training.train_ridge)
    for alpha, (_, weights) in zip((0.1, 1, 10, 50), fits, strict=True):
        expected = np.linalg.solve(
            odd.x.T @ odd.x + alpha * np.eye(12), odd.x.T @ odd.y
        )
        assert weights == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("job", "penalties"),
    [
        (training.train_lasso, [(0.001, 1), (0.01, 1), (0.1, 1), (1, 1)]),
        (training.train_elastic_net, [(0.01, 0.2), (0.1, 0.5), (1, 0.7), (10, 0.9)]),
    ],
)
def test_sparse_fits_satisfy_kkt_conditions(odd, job, penalties):
    for (alpha, l1_ratio), (row, weights) in zip(
        penalties, get_verified_linear_fits(odd, job), strict=True
    ):
        residuals = odd.y - row.intercept - odd.x @ weights
        neg_grad = (
            odd.x.T @ residuals / len(residuals) - alpha * (1 - l1_ratio) * weights
        )
        assert residuals.mean() == pytest.approx(0, abs=1e-8)
        assert np.abs(neg_grad).max() <= alpha * l1_ratio + 1e-6
        active = weights != 0
        assert neg_grad[active] == pytest.approx(
            alpha * l1_ratio * np.sign(weights[active]), abs=1e-6
        )


def test_linear_svr_objective_matches_admm(odd):
    design = np.column_stack([np.ones(len(odd.y)), odd.x])

    def compute_objective(coef):
        return (
            coef[1:] @ coef[1:] / 2
            + np.maximum(np.abs(odd.y - design @ coef) - 0.1, 0).sum()
        )

    # Reference solution: ADMM, run for far more iterations than it needs to converge.
    update_matrix = np.linalg.solve(
        np.diag([0] + [20] * 12) + design.T @ design, design.T
    )
    residuals, multipliers = np.zeros((2, len(odd.y)))
    for _ in range(5_000):
        coef = update_matrix @ (odd.y - residuals + multipliers)
        shifted_residuals = odd.y - design @ coef + multipliers
        multipliers = np.sign(shifted_residuals) * np.clip(
            np.abs(shifted_residuals) - 0.1, 0, 20
        )
        residuals = shifted_residuals - multipliers

    ((row, weights),) = get_verified_linear_fits(odd, training.train_linear_svr)
    assert row.objective == pytest.approx(
        compute_objective(np.array([row.intercept, *weights]))
    )
    assert row.objective == pytest.approx(compute_objective(coef), rel=0.005)


@pytest.mark.parametrize("region_rows", [128, 8_192])
def test_per_station_knn_matches_brute_force(odd, configure, monkeypatch, region_rows):
    monkeypatch.setattr(regions, "GUIDE_POINTS", 150)
    configure(NEIGHBOR_REGION_ROWS.key, region_rows)
    configure(GROUP_ROWS.key, region_rows // 4)
    ranked_labels = []
    for station, point in zip(odd.rows.station_id, odd.rows[SCALED_COLUMNS].to_numpy()):
        in_station = (odd.train.station_id == station).to_numpy()
        order = np.argsort(
            np.linalg.norm(odd.x[in_station] - point, axis=1), kind="stable"
        )
        ranked_labels.append(
            odd.y[in_station][order] if in_station.any() else odd.y.mean(keepdims=True)
        )

    result = odd.run(training.train_knn)
    assert list(result.k) == [3, 5, 7, 9]
    assert_best_is_marked(result)
    for _, row in result.iterrows():
        assert_scores_match(
            row, odd.rows, [labels[: row.k].mean() for labels in ranked_labels]
        )
    assert_scores_match(
        result[result.is_best].iloc[0], odd.rows, odd.saved_predictions("knn")
    )


@pytest.mark.parametrize("name", ["usual", "odd"])
def test_approximate_knn_recall_is_at_least_90_percent(spark, request, configure, name):
    configure(NEIGHBOR_REGION_ROWS.key, 128)
    dataset = request.getfixturevalue(name)
    result = to_pandas(
        training.knn_network_approx(spark, dataset.data_dir), *KEY_COLS, "place"
    )
    queries = dataset.rows[dataset.rows.data_split == "test"][SCALED_COLUMNS].to_numpy()
    distances = np.array(
        [np.linalg.norm(dataset.x - query, axis=1) for query in queries]
    )

    train_idx = dataset.train.set_index(list(KEY_COLS)).index.get_indexer(
        list(zip(result.neighbor_station_id, result.neighbor_ts))
    )
    neighbor_idx = train_idx.reshape(-1, 9)
    knn_distances = result.distance.to_numpy().reshape(-1, 9)
    assert all(len(set(row)) == 9 for row in neighbor_idx)
    np.testing.assert_allclose(
        knn_distances, np.take_along_axis(distances, neighbor_idx, 1), atol=1e-9
    )
    assert (np.diff(knn_distances) >= 0).all()
    assert (knn_distances <= np.sort(distances)[:, 8:9] + 1e-9).mean() >= 0.9
    np.testing.assert_allclose(
        result.prediction[::9], dataset.y[neighbor_idx].mean(axis=1)
    )


def test_random_forests(usual):
    result = usual.run(training.train_random_forest)
    assert list(result.config) == ["RF_1", "RF_2", "RF_3", "RF_4"]
    assert result.test_r2.min() >= 0.8
    assert_best_is_marked(result)
    best = result[result.is_best].iloc[0]
    assert_scores_match(best, usual.rows, usual.saved_predictions("random_forest"))
    comparison_df = usual.workspace.read_table("random_forest_comparison").where(
        "config = 'RF_2'"
    )
    assert comparison_df.first().parameters == {
        "trees": "200",
        "max_depth": "15",
        "min_split": "5",
    }


@pytest.mark.parametrize(
    ("job", "family", "median_error"),
    [
        (training.train_extra_trees, families.EXTRA_TREES, 8),
        (training.train_boosted_trees, families.BOOSTED_TREES, 8),
        (training.train_neural_regressor, families.NEURAL, math.inf),
    ],
)
def test_held_out_accuracy(usual, configure, job, family, median_error):
    configure(TREE_NODE_ROWS.key, 1_500)
    result = usual.run(job, *KEY_COLS)
    assert result[[*KEY_COLS, "data_split", "aqi"]].equals(
        usual.rows[[*KEY_COLS, "data_split", "aqi"]]
    )

    predictions = {
        name: result[f"pred_{n}"] for n, name in enumerate(family.grid, start=1)
    }
    scores = {
        name: compute_expected_scores(result, predicted)
        for name, predicted in predictions.items()
    }
    for name, predicted in predictions.items():
        assert scores[name]["test_r2"] >= 0.7
        assert (predicted - result.aqi)[
            result.data_split == "test"
        ].abs().median() <= median_error
    best = min(scores, key=lambda name: scores[name]["combined_score"])
    assert set(result.best_config) == {best}
    np.testing.assert_allclose(
        usual.saved_predictions(family.name), predictions[best], atol=1e-4
    )


def make_synthetic_train_rows(spark, n_rows, values=1_000):
    """Generate training data with features hashed from the row ID and a label based on three."""
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), {values}) / {values} AS {name}"
        for name in FEATURE_COLS
    )
    base_exprs = (
        "id AS station_id",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
        "'train' AS data_split",
    )
    label_expr = "200 * pm2_5 + 90 * sin(7 * pm10) * humidity + station_id * 377 % 999 / 99 AS aqi"
    return TrainingData.of(
        spark.range(n_rows)
        .selectExpr(*base_exprs, *feature_exprs)
        .selectExpr("*", label_expr)
    )


def collect_predictions(model, data):
    """Collect the features, labels and predictions of all rows as NumPy arrays."""
    rows = to_pandas(data.rows, *KEY_COLS)
    scored = to_pandas(model.predict(data.rows), *KEY_COLS)
    return np.stack(rows.features), rows.aqi.to_numpy(), np.stack(scored.predictions)


@pytest.mark.parametrize("random_cuts", [False, True])
def test_forest_is_independent_of_size_limits_partitioning_and_test_rows(
    odd, configure, monkeypatch, random_cuts
):
    grid = [ForestSettings(12, 2), ForestSettings(20, 6, 9), ForestSettings(8, 30)]
    data = features.load_training_data(odd.workspace, odd.data_dir)
    local_model = Forests.fit(data, grid, random_cuts=random_cuts)
    expected = local_model.predict(data.rows).toArrow()

    configure(TREE_NODE_ROWS.key, 100)
    configure(BROADCAST_BYTES.key, 0)
    monkeypatch.setattr(passes, "BLOCK_ROWS", 50)
    monkeypatch.setattr(passes, "MAX_SHARD_ROWS", 200)
    train_only = replace(data, table=data.side("train").repartition(5))
    distributed_model = Forests.fit(train_only, grid, random_cuts=random_cuts)
    assert (
        local_model.top["depth"].max() == 1 and distributed_model.top["depth"].max() > 2
    )
    assert_same_rows(distributed_model.predict(data.rows), expected)


def test_shallow_forest_on_large_data_is_identical_without_local_subtrees(
    spark, configure
):
    data = make_synthetic_train_rows(spark, 70_000)
    grid = [ForestSettings(3, 5)]
    local_model = Forests.fit(data, grid)
    configure(TREE_NODE_ROWS.key, 8_000)
    distributed_model = Forests.fit(data, grid)
    assert distributed_model.crowns.isEmpty() and not local_model.crowns.isEmpty()
    np.testing.assert_array_equal(
        collect_predictions(distributed_model, data)[2],
        collect_predictions(local_model, data)[2],
    )


def test_each_tree_root_is_fitted_independently_on_full_dataset(spark):
    data = make_synthetic_train_rows(spark, 70_000)
    grid = [ForestSettings(30, 1), ForestSettings(1, 1)]
    random_forest, extra_trees = (
        Forests.fit(data, grid, random_cuts=flag) for flag in (False, True)
    )
    sizes = random_forest.top["size"][:30]
    assert len(set(sizes)) > 25 and sizes / 70_000 == pytest.approx(
        1 - 1 / math.e, abs=0.01
    )
    assert set(extra_trees.top["size"][:30]) == {70_000}
    assert (
        extra_trees.top["threshold"][:30].std()
        > 5 * random_forest.top["threshold"][:30].std()
    )

    _, y, predictions = collect_predictions(extra_trees, data)
    values, leaf_ids = np.unique(predictions[:, 1], return_inverse=True)
    np.testing.assert_allclose(
        values, [y[leaf_ids == 0].mean(), y[leaf_ids == 1].mean()], rtol=1e-6
    )


def test_boosting_fits_residuals_sequentially_within_max_depth(spark):
    data = make_synthetic_train_rows(spark, 70_000)
    model = BoostedTrees.fit(
        data, [BoostingSettings(1, 1.0, 1), BoostingSettings(16, 0.3, 3)]
    )
    x, y, predictions = collect_predictions(model, data)
    assert len(set(predictions[:, 0])) == 2

    nodes = model.trees[1]
    y_pred = np.full(len(y), y.mean())
    assert (nodes["depth"].max(), np.sum(nodes["depth"] == 0)) == (3, 16)
    for _, leaf_ids in TreeTraverser(nodes).leaves(range(16), as_single(x)):
        for leaf in set(leaf_ids):
            mean_residual = (y - y_pred)[leaf_ids == leaf].mean()
            assert nodes["value"][leaf] == pytest.approx(0.3 * mean_residual, abs=1e-3)
        y_pred += nodes["value"][leaf_ids]
    np.testing.assert_allclose(predictions[:, 1], y_pred, atol=1e-3)


def test_boosting_without_overlap_matches_standard_gradient_boosting(spark):
    data = make_synthetic_train_rows(spark, 3_000, values=12)
    settings = BoostingSettings(4, 0.5, 3, overlap=False)
    x, y, predictions = collect_predictions(BoostedTrees.fit(data, [settings]), data)
    expected = np.full(len(y), y.mean())
    for _ in range(4):
        expected += 0.5 * predict_with_reference_tree(x, y - expected, 3)
    np.testing.assert_allclose(predictions[:, 0], expected, atol=1e-3)


def test_neural_network_is_independent_of_partition_count(spark, monkeypatch):
    data = make_synthetic_train_rows(spark, 8_000)
    grid = [NetworkSettings((16, 8), "relu", 0.001, max_passes=8)]
    weights = []
    for shard_rows in (8_000, 1_000):
        monkeypatch.setattr(passes, "MIN_SHARD_ROWS", shard_rows)
        monkeypatch.setattr(passes, "MAX_SHARD_ROWS", shard_rows)
        weights += NeuralNetworks.fit(data, grid).weights
    np.testing.assert_array_equal(*weights)


@pytest.mark.parametrize("name", ["usual", "odd"])
def test_station_forests(request, name):
    dataset = request.getfixturevalue(name)
    result = dataset.run(training.train_station_forests, *KEY_COLS)
    label_stats = dataset.train.groupby("station_id").aqi.agg(
        ["count", "min", "max", "mean"]
    )
    rows = result.join(label_stats, "station_id")

    assert len(rows) == len(dataset.rows) - len(dataset.train)
    assert list(rows.train_rows) == list(rows["count"].fillna(0))
    assert list(rows.prediction.between(rows["min"], rows["max"])) == list(
        rows.train_rows > 0
    )
    assert ((rows.prediction - rows.aqi) ** 2).mean() < (
        (rows["mean"] - rows.aqi) ** 2
    ).mean()

    station = int(label_stats["count"].idxmax())
    saved = dataset.saved("station_forests")
    station_model = replace(saved, model=saved.model.for_stations(station))
    merged = to_pandas(station_model.predict(dataset.features).dropna()).merge(
        result, on=list(KEY_COLS)
    )
    assert set(merged.station_id) == {station}
    np.testing.assert_allclose(merged.prediction_x, merged.prediction_y, rtol=1e-6)


def test_large_station_forest_matches_single_task_fit(odd, configure):
    data = features.load_training_data(odd.workspace, odd.data_dir)
    expected = families.STATION_FORESTS.fit_all(data).predict(data.rows).toArrow()
    configure(TREE_NODE_ROWS.key, odd.train.station_id.value_counts().max() - 1)
    assert_same_rows(
        families.STATION_FORESTS.fit_all(data).predict(data.rows), expected
    )


def compute_dual_lower_bound(kernel, y, c, epsilon):
    """Return a tight lower bound on the SVR objective by running SMO on the full kernel matrix."""
    alpha = np.zeros(len(y))
    grad = y.copy()
    diag = np.diag(kernel)
    for _ in range(100_000):
        grad_up = np.where(
            alpha < c, grad - np.where(alpha < 0, -epsilon, epsilon), -np.inf
        )
        grad_down = np.where(
            alpha > -c, grad - np.where(alpha > 0, epsilon, -epsilon), np.inf
        )
        i, j = grad_up.argmax(), grad_down.argmin()
        if grad_up[i] - grad_down[j] < 1e-3:
            break
        unclipped_step = (grad_up[i] - grad_down[j]) / max(
            diag[i] + diag[j] - 2 * kernel[i, j], 1e-12
        )
        step = min(
            unclipped_step,
            c * (alpha[i] >= 0) - alpha[i],
            alpha[j] + c * (alpha[j] <= 0),
        )
        alpha[[i, j]] += step, -step
        grad -= step * (kernel[i] - kernel[j])
    return y @ alpha - alpha @ kernel @ alpha / 2 - epsilon * np.abs(alpha).sum()


def test_kernel_svr_objective_matches_full_kernel_solver(odd):
    grid = [families.KERNEL_SVR.grid[name] for name in ("SVR_2", "SVR_3")]
    model = KernelSvr.fit(
        features.load_training_data(odd.workspace, odd.data_dir), grid
    )
    assert len(model.landmarks) < len(odd.y)
    for settings, (intercept, *weights) in zip(grid, model.coefficients):
        residuals = (
            odd.y
            - intercept
            - kernel_matrix(settings.kernel, model.landmarks, odd.x) @ weights
        )
        norm = (
            weights
            @ kernel_matrix(settings.kernel, model.landmarks, model.landmarks)
            @ weights
        )
        objective = (
            norm / 2
            + settings.c * np.maximum(np.abs(residuals) - settings.epsilon, 0).sum()
        )
        bound = compute_dual_lower_bound(
            kernel_matrix(settings.kernel, odd.x, odd.x),
            odd.y,
            settings.c,
            settings.epsilon,
        )
        assert bound <= objective <= 1.01 * bound


def test_kernel_svr_gradient_fallback_matches_normal_equations(spark, monkeypatch):
    data = make_synthetic_train_rows(spark, 4_000)
    settings = svr.SvrSettings("radial", 10.0, 0.2, landmarks=24)

    def fit_and_compute_objective():
        model = KernelSvr.fit(data, [settings])
        (_, y, predicted), weights = (
            collect_predictions(model, data),
            model.coefficients[0][1:],
        )
        norm = (
            weights
            @ kernel_matrix(settings.kernel, model.landmarks, model.landmarks)
            @ weights
        )
        return (
            norm / 2
            + settings.c
            * np.maximum(np.abs(y - predicted[:, 0]) - settings.epsilon, 0).sum()
        )

    def spy_sum(shards, map_fn):
        summed_funcs.append(map_fn.func)
        return original_sum(shards, map_fn)

    expected = fit_and_compute_objective()
    original_sum = passes.Shards.sum
    summed_funcs = []
    monkeypatch.setattr(svr, "COSTLY_PRODUCTS", 0)
    monkeypatch.setattr(passes.Shards, "sum", spy_sum)
    assert fit_and_compute_objective() == pytest.approx(expected, rel=1e-3)
    assert summed_funcs.count(svr._build_normal_equations) == 3


def test_kernel_svr(usual):
    result = usual.run(training.train_kernel_svr)
    assert list(result.kernel) == ["radial", "cubic", "sigmoid"]
    assert result.test_r2.min() > 0.2
    assert_best_is_marked(result)
    assert_scores_match(
        result[result.is_best].iloc[0],
        usual.rows,
        usual.saved_predictions("kernel_svr"),
    )


@pytest.mark.parametrize("activation", ["relu", "tanh"])
def test_network_gradient_matches_finite_differences(activation):
    network = NetworkSettings((5, 3), activation, alpha=0.3)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 12))
    y = rng.normal(size=20)
    weights = network.initial_weights()

    def loss(flat_weights):
        layers = network.layers(flat_weights)
        penalty = network.alpha * sum((layer[:-1] ** 2).sum() for layer in layers)
        return (((network.forward(layers, x)[-1][:, 0] - y) ** 2).sum() + penalty) / 2

    numeric_grad = [
        (loss(weights + d) - loss(weights - d)) / 2e-6
        for d in np.eye(len(weights)) * 1e-6
    ]
    loss_and_grad = network.error(weights, x, y) + network.penalty(weights)
    assert loss_and_grad == pytest.approx([loss(weights), *numeric_grad], abs=1e-6)


def test_sum_over_many_shards_counts_each_row_once(odd, monkeypatch):
    monkeypatch.setattr(passes, "BLOCK_ROWS", 15)
    monkeypatch.setattr(passes, "MAX_SHARD_ROWS", 40)
    monkeypatch.setattr(passes, "FAN_IN", 3)
    data = features.load_training_data(odd.workspace, odd.data_dir)
    with passes.cache_shards(data.train, data.train_rows) as shards:
        sums = shards.sum(lambda block: np.array([len(block.y), 0, block.y.sum()]))
    assert shards.count > 9
    assert sums == pytest.approx([len(odd.y), 0, odd.y.sum()])


def test_both_split_strategies_score_all_rows(spark, odd):
    result = to_pandas(
        training.compare_split_strategies(spark, odd.data_dir), "split", "config"
    )
    assert list(result.split) == ["by_time", "by_time", "random", "random"]
    assert set(result.train_rows + result.test_rows) == {len(odd.rows)}

    by_time = odd.rows.sort_values("ts")
    is_train = np.arange(len(by_time)) < result.train_rows[0]
    assert is_train.mean() == pytest.approx(0.8, abs=0.01)
    design = by_time[SCALED_COLUMNS].assign(one=1.0)
    coef = np.linalg.lstsq(design[is_train], by_time.aqi[is_train])[0]
    rows = by_time.assign(data_split=np.where(is_train, "train", "test"))
    assert result.train_rmse[0] == pytest.approx(
        compute_expected_scores(rows, design @ coef)["train_rmse"]
    )


@pytest.mark.parametrize(
    "job", [training.train_ridge, training.compare_split_strategies]
)
def test_training_raises_on_empty_input(spark, empty_dir, job):
    with pytest.raises(ValueError, match="no train rows"):
        job(spark, empty_dir)


def test_scaled_features_and_predictions_are_null_without_train_rows(
    spark, odd, tables
):
    station, ts = odd.rows[odd.rows.data_split == "test"].iloc[0][list(KEY_COLS)]
    data_dir = tables(observations=[(1, station, ts)])
    assert features.standardize_features(spark, data_dir).select(
        SCALED_COLUMNS
    ).collect() == [(None,) * 12]
    (row,) = training.train_station_forests(spark, data_dir).collect()
    assert (row.train_rows, row.prediction) == (0, None)


def test_boosting_shards_are_range_partitioned_by_label_in_float64(spark, monkeypatch):
    def spy_boost(shards, *args):
        blocks.extend(passes.unpack_blocks(shards.blocks.toArrow().to_batches()))
        original_boost(shards, *args)

    blocks = []
    original_boost = boosting._boost
    data = make_synthetic_train_rows(spark, 4_000)
    monkeypatch.setattr(passes, "MAX_SHARD_ROWS", 1_000)
    monkeypatch.setattr(boosting, "_boost", spy_boost)
    BoostedTrees.fit(data, [BoostingSettings(1, 1.0, 1)])
    x, y, _ = passes.Block.joined(reversed(blocks))
    assert len(blocks) >= 4 and x.dtype == np.float64
    assert list(y) == sorted(to_pandas(data.train).aqi)


def test_identical_labels_do_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(passes, "MAX_SHARD_ROWS", 1_000)
    train_df = make_synthetic_train_rows(spark, 4_000).train
    with passes.cache_shards_by_label(
        train_df.withColumn("aqi", train_df.aqi * 0), 4_000
    ) as shards:
        sizes = [
            len(block.y)
            for block in passes.unpack_blocks(shards.blocks.toArrow().to_batches())
        ]
    assert sum(sizes) == 4_000 and sizes[0] < max(sizes) < 1_200


def test_forest_prediction_shuffles_features_as_float32(spark, configure, monkeypatch):
    def spy_by_region(queries_df, *args):
        byte_lengths.extend(
            queries_df.selectExpr("octet_length(features)").distinct().collect()
        )
        return regions.by_region(queries_df, *args)

    data = make_synthetic_train_rows(spark, 2_000)
    byte_lengths = []
    model = Forests.fit(data, [ForestSettings(3, 8)])
    expected = model.predict(data.rows).toArrow()
    configure(BROADCAST_BYTES.key, 0)
    monkeypatch.setattr("hazeline.models.forests.by_region", spy_by_region)
    assert_same_rows(model.predict(data.rows), expected)
    assert byte_lengths == [(4 * len(FEATURE_COLS),)]


def test_split_search_pruning_does_not_change_forest(spark, configure, monkeypatch):
    def spy_proven_cuts(rows, node_ids, cuts, search_range):
        best_splits = original_proven_cuts(rows, node_ids, cuts, search_range)
        if search_range.any():
            outcomes.update(np.isin(node_ids[search_range > 0], best_splits["node"]))
        return best_splits

    label_expr = "if(pm2_5 < 0.5, 50 * wind_speed, 200 + 50 * pm10) AS aqi"
    features_df = make_synthetic_train_rows(spark, 70_000, values=12).table
    data = TrainingData.of(features_df.drop("aqi").selectExpr("*", label_expr))
    grid = [ForestSettings(3, 4)]
    original_proven_cuts = growth._DistributedNodeRows._proven_cuts
    outcomes = set()
    configure(TREE_NODE_ROWS.key, 8_000)
    baseline_model = Forests.fit(data, grid)
    for name in ("_SKIMMED_LEVEL", "_SKIMMED_NODE", "_SKIMMED_SHARE"):
        monkeypatch.setattr(growth, name, 1)
    monkeypatch.setattr(growth._DistributedNodeRows, "_proven_cuts", spy_proven_cuts)
    np.testing.assert_array_equal(Forests.fit(data, grid).top, baseline_model.top)
    assert outcomes == {False, True}
