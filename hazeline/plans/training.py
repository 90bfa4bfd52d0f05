"""Training jobs: each fits a model family's configurations, compares them and saves the best.

Jobs read the workspace's feature table, or compute the same features if it does not exist. The
comparison is written to the ``<family>_comparison`` table, and the best model is saved with its
scaling and feature order to ``models/<family>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.columns import FEATURE_COLS, KEY_COLS, LABEL_COL, STATION_COL
from hazeline.functions.numeric import clip
from hazeline.models import families
from hazeline.models.base import PREDICTIONS_COL
from hazeline.models.data import TrainingData
from hazeline.models.families import ModelFamily
from hazeline.models.neighbors import NEIGHBORS_COL, NeighborIndex, mean_neighbor_label
from hazeline.models.saved import SavedModel
from hazeline.models.svr import linear_objective
from hazeline.models.trials import (
    Trial,
    build_comparison_table,
    get_ranking_score,
    train_and_save,
)
from hazeline.operators.scoring import SCORE_COLUMNS, TEST, split_by_time
from hazeline.operators.skew import SkewedStations
from hazeline.operators.statistics import coalesce_for_sketches
from hazeline.plans.features import load_training_data
from hazeline.session import run_concurrently
from hazeline.sources.tables import create_local_dataframe
from hazeline.sources.workspace import Workspace

# Folder name for the best model across all families.
BEST_MODEL_NAME = "winner"

NETWORK_NEIGHBORS = 9
# Other regions are probed only within this fraction of the search radius; 1 gives an exact search.
NETWORK_SEARCH_RADIUS_FACTOR = 0.55


def run_trial(
    workspace: Workspace,
    family: ModelFamily,
    data: TrainingData,
    *,
    keep_predictions: bool = False,
) -> Trial:
    """Fit and score a model family, write its comparison table and save its best model."""
    trial = Trial.run(family, data, keep_predictions=keep_predictions)
    workspace.write_table(f"{family.name}_comparison", build_comparison_table([trial]))
    trial.save_best(workspace.model_folder(family.name))
    return trial


def _train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    family: ModelFamily,
    **options: bool,
) -> Trial:
    workspace = Workspace(spark, work_dir)
    return run_trial(
        workspace, family, load_training_data(workspace, data_dir), **options
    )


def _select_scores(trial: Trial) -> DataFrame:
    return build_comparison_table([trial]).select("config", *SCORE_COLUMNS, "is_best")


def _select_weights_and_scores(trial: Trial) -> DataFrame:
    scores = _select_scores(trial)
    weight_cols = ["intercept", *(f"w_{name}" for name in FEATURE_COLS)]
    config_coefs = zip(trial.scores, trial.model.coefficients)
    weights = create_local_dataframe(
        scores.sparkSession,
        (
            {"config": config, **dict(zip(weight_cols, coefs))}
            for config, coefs in config_coefs
        ),
        ", ".join(["config string", *(f"{name} double" for name in weight_cols)]),
    )
    joined = scores.join(weights, "config")
    return joined.select(
        "config", *SCORE_COLUMNS[:2], *weight_cols, *SCORE_COLUMNS[2:], "is_best"
    )


def _select_predictions(trial: Trial) -> DataFrame:
    prediction_cols = (
        F.col(PREDICTIONS_COL)[i].alias(f"pred_{i + 1}")
        for i in range(len(trial.scores))
    )
    best_config = F.lit(trial.best).alias("best_config")
    return trial.predictions.select(
        *KEY_COLS, "data_split", LABEL_COL, *prediction_cols, best_config
    )


def train_linear_regression(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train a least-squares AQI model and return its weights and scores."""
    return _select_weights_and_scores(
        _train(spark, data_dir, work_dir, families.LINEAR)
    ).drop("is_best")


def train_ridge(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train ridge regressions at four penalty strengths and return their weights and scores."""
    return _select_weights_and_scores(_train(spark, data_dir, work_dir, families.RIDGE))


def train_lasso(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train lasso regressions at four penalty strengths and return their weights and scores."""
    return _select_weights_and_scores(_train(spark, data_dir, work_dir, families.LASSO))


def train_elastic_net(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train four elastic-net regressions and return their weights and scores."""
    return _select_weights_and_scores(
        _train(spark, data_dir, work_dir, families.ELASTIC_NET)
    )


def train_linear_svr(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train a linear SVR, robust to label outliers, and return its weights, scores and objective."""
    trial = _train(spark, data_dir, work_dir, families.LINEAR_SVR)
    best_params = trial.family.grid[trial.best]
    objective = linear_objective(trial.data, trial.model.coefficients[0], best_params)
    return (
        _select_weights_and_scores(trial)
        .drop("is_best")
        .withColumn("objective", F.lit(objective))
    )


def train_kernel_svr(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train SVR models with RBF, cubic and sigmoid kernels and return their scores."""
    parameters = F.col("parameters")
    return build_comparison_table(
        [_train(spark, data_dir, work_dir, families.KERNEL_SVR)]
    ).select(
        "config",
        parameters["kernel"].alias("kernel"),
        *(parameters[name].cast("double").alias(name) for name in ("c", "epsilon")),
        *SCORE_COLUMNS,
        "is_best",
    )


def train_knn(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train exact per-station k-NN regressions for four values of k and return their scores."""
    k = F.col("parameters")["k"].cast("int").alias("k")
    trial = _train(spark, data_dir, work_dir, families.KNN)
    return build_comparison_table([trial]).select(
        "config", k, *SCORE_COLUMNS, "is_best"
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train four random forests and return their scores."""
    return _select_scores(_train(spark, data_dir, work_dir, families.RANDOM_FOREST))


def train_extra_trees(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train four extra-trees ensembles and return their predictions for every row."""
    family = families.EXTRA_TREES
    return _select_predictions(
        _train(spark, data_dir, work_dir, family, keep_predictions=True)
    )


def train_boosted_trees(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train four gradient-boosted tree models and return their predictions for every row."""
    family = families.BOOSTED_TREES
    return _select_predictions(
        _train(spark, data_dir, work_dir, family, keep_predictions=True)
    )


def train_neural_regressor(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train three small neural networks and return their predictions for every row."""
    return _select_predictions(
        _train(spark, data_dir, work_dir, families.NEURAL, keep_predictions=True)
    )


def select_model_family(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train all ten families on the same split and rank their best models by combined score.

    All configurations are written to the ``model_comparison`` table. The best model overall is
    also saved to ``models/winner``, which can be passed to forecast jobs as ``model_dir``.
    """
    workspace = Workspace(spark, work_dir)
    data = load_training_data(workspace, data_dir)
    trials = run_concurrently(
        spark, lambda f: run_trial(workspace, f, data), families.CANDIDATE_FAMILIES
    )
    comparison = workspace.write_table(
        "model_comparison", build_comparison_table(trials)
    )

    ranked = sorted(
        trials, key=lambda trial: get_ranking_score(trial.scores[trial.best])
    )
    ranked[0].save_best(workspace.model_folder(BEST_MODEL_NAME))
    ranked_families = F.lit([trial.family.name for trial in ranked])
    return (
        comparison.filter("is_best")
        .drop("parameters", "train_r2", "rmse_gap", "r2_gap", "is_best")
        .withColumn(
            "place", F.array_position(ranked_families, F.col("family")).cast("int")
        )
    )


def compare_split_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score linear regression and the smallest forest on both random and time-based splits.

    The random split leaks readings adjacent in time into the training set. Holding out roughly
    the latest 20% instead shows how much this leakage overstates model performance.
    """

    def evaluate_split(split_name: str, data: TrainingData) -> DataFrame:
        trials = [
            Trial.run(family, data)
            for family in (families.LINEAR, families.SMALL_FOREST)
        ]
        return build_comparison_table(trials).select(
            F.lit(split_name).alias("split"), "config", *SCORE_COLUMNS
        )

    random_split = load_training_data(Workspace(spark), data_dir)
    random_scores = evaluate_split("random", random_split)
    (cutoff_ts,) = (
        coalesce_for_sketches(random_split.table)
        .agg(F.percentile_approx("ts", 0.8))
        .first()
    )
    time_split = TrainingData.of(split_by_time(random_split.table, cutoff_ts))
    return random_scores.union(evaluate_split("by_time", time_split))


def train_station_forests(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train one forest per station on that station's history and predict its test readings.

    The forests are saved as one table keyed by station. Stations without training rows get null predictions.
    """
    workspace = Workspace(spark, work_dir)
    data = load_training_data(workspace, data_dir)
    family = families.STATION_FORESTS
    model_folder = workspace.model_folder(family.name)
    test_df = data.side(TEST)
    if data.train_rows:
        train_and_save(model_folder, family, data)
        predictions = SavedModel.load(model_folder).predict(test_df, LABEL_COL)
    else:
        predictions = test_df.withColumn("prediction", F.lit(None).cast("double"))

    train_stats = data.train.groupBy(STATION_COL).agg(
        F.count("*").alias("train_rows"),
        F.min(LABEL_COL).alias("low"),
        F.max(LABEL_COL).alias("high"),
    )
    with_train_stats = SkewedStations.find(test_df).join(
        predictions, train_stats, "left"
    )
    return with_train_stats.select(
        *KEY_COLS,
        LABEL_COL,
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        clip("prediction", F.col("low"), F.col("high")).alias("prediction"),
    )


def knn_network_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test reading's nine nearest training readings across stations, and their mean AQI.

    The search is approximate: it skips distant regions, so it occasionally returns the next
    closest reading in place of a true neighbour.
    """
    data = load_training_data(Workspace(spark), data_dir)
    index = NeighborIndex.build(data.train, NETWORK_NEIGHBORS, by_station=False)
    test_df = data.side(TEST).select(*KEY_COLS, data.scaler.vector())
    neighbors = index.search(test_df, NETWORK_NEIGHBORS, NETWORK_SEARCH_RADIUS_FACTOR)
    return (
        neighbors.withColumn("prediction", mean_neighbor_label(NETWORK_NEIGHBORS))
        .select(
            *KEY_COLS,
            "prediction",
            F.posexplode(NEIGHBORS_COL).alias("position", "neighbor"),
        )
        .select(
            *KEY_COLS,
            (F.col("position") + 1).alias("place"),
            *(
                F.col("neighbor")[name].alias(f"neighbor_{name}")
                for name in (*KEY_COLS, LABEL_COL)
            ),
            "neighbor.distance",
            "prediction",
        )
    )
